"""Labelled corpus lines (``id,label,text``) and stop-word files.

A corpus line splits at its first two commas; the text keeps any later commas, quotes and
carriage returns. The label must be an optional sign and ASCII digits once spaces and tabs
around it are removed. Lines that fail are quarantined with a reason instead of aborting the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmood.functions.text import strip_ws

LABEL_PATTERN = r"\A[+-]?[0-9]+\z"


def read_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read corpus or stop-word lines with an explicit one-column schema (``line string``)."""
    if fmt == "text":
        return spark.read.schema("value string").text(path).withColumnRenamed("value", "line")
    return spark.read.schema("line string").format(fmt).load(path)


def _fields(line: Column) -> Column:
    return F.split(line, ",", 3)


def parse_lines(lines: DataFrame, split: str | None = None) -> DataFrame:
    """Split raw lines into fields and classify them.

    Returns ``line, doc_id, label_text, text, label, reason`` where ``reason`` is null for a
    usable document, else ``too_few_fields``, ``bad_label`` or ``label_out_of_range``.
    """
    parts = _fields(F.col("line"))
    label_text = F.regexp_replace(F.get(parts, 1), r"^[ \t]+|[ \t]+$", "")
    label = F.when(label_text.rlike(LABEL_PATTERN), label_text.try_cast("int"))
    out = lines.select(
        *([F.lit(split).alias("split")] if split is not None else []),
        "line",
        F.size(parts).alias("_n"),
        F.get(parts, 0).alias("doc_id"),
        F.get(parts, 2).alias("text"),
        label.alias("label"),
    )
    reason = (
        F.when(F.col("_n") < 3, F.lit("too_few_fields"))
        .when(F.col("label").isNull(), F.lit("bad_label"))
        .when(~F.col("label").isin(0, 1), F.lit("label_out_of_range"))
    )
    return out.withColumn("reason", reason).drop("_n")


def corpus_documents(lines: DataFrame, split: str | None = None, strict: bool = False,
                     binary_only: bool = False) -> DataFrame:
    """Documents ``doc_id, label, text`` from corpus lines that parse.

    With ``binary_only`` only labels 0 and 1 are kept (the usable documents). With ``strict`` an
    unparsable line raises instead of being skipped.
    """
    parsed = parse_lines(lines, split)
    if strict:
        unparsable = F.col("reason").isin("too_few_fields", "bad_label")
        parsed = parsed.where(
            F.when(unparsable, F.raise_error(F.concat(F.lit("unparsable corpus line: "), F.col("line"))))
            .otherwise(F.lit(True))
        )
    usable = F.col("reason").isNull()
    keep = usable if binary_only else usable | (F.col("reason") == "label_out_of_range")
    cols = (["split"] if split is not None else []) + ["doc_id", "label", "text"]
    return parsed.where(keep).select(*cols)


def corpus_rejects(lines: DataFrame, split: str | None = None) -> DataFrame:
    """Lines that are not usable documents, with the reason; repeated bad lines repeat."""
    parsed = parse_lines(lines, split)
    cols = (["split"] if split is not None else []) + ["line", "reason"]
    return parsed.where(F.col("reason").isNotNull()).select(*cols)


def stopwords(lines: DataFrame) -> DataFrame:
    """Distinct stop words: each line stripped of surrounding white space, empty lines dropped."""
    word = strip_ws(F.col("line"))
    return lines.select(word.alias("word")).where(F.col("word") != "").distinct()
