"""Prepare a text corpus for training: five stages, each reading what the one before it kept.

Every stage takes ``(spark, docs, base_dir)`` and returns a DataFrame. All but the last return the
columns of ``docs``. ``run`` applies them to the ``documents`` table and stores each result.
Rows without a ``doc_id`` or with a repeated one are documents of their own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmood.llm import byte_bpe, decontaminate, repeated_bytes, simhash, toxicity
from trendmood.llm.store import keep, mapped, read
from trendmood.operators.ordering import exclusive_running_sum


def with_row_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row_id``, a number that no other row has, in the order of ``doc_id``. It is
    ``doc_id`` itself if all are filled and unique; otherwise rows without one come last."""
    unclear = docs.groupBy("doc_id").count().where("doc_id is null or count > 1")
    if unclear.isEmpty():
        return docs.withColumn("row_id", F.col("doc_id").cast("long"))
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", F.xxhash64("text").alias("text"))
    rows = docs.withColumns({"_order": order, "_one": F.lit(1)})
    return exclusive_running_sum(rows, "_order", "_one", "row_id").drop("_order", "_one")


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is 0.5 or more. The lexicon is learnt from the labelled
    documents among ``docs``."""
    lexicon = toxicity.learn(toxicity.sample(docs, read(spark, base_dir, "labels")))
    return toxicity.score(docs, lexicon, out="_score").where("_score < 0.5").drop("_score")


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id."""
    rows = with_row_ids(docs)
    kept = simhash.groups(rows, "row_id").select(F.col("component_id").alias("row_id")).distinct()
    return rows.join(kept, "row_id", "left_semi").select(docs.columns)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut byte strings that an earlier document holds already, with what remains of a character cut
    in half, and drop documents of which nothing is left. ``n_chars`` follows the new text."""
    rows = with_row_ids(docs).withColumnsRenamed({"doc_id": "_given", "row_id": "doc_id"})
    cut = repeated_bytes.remove(rows, repeated_bytes.matches(rows)).where("n_removed = 0 or n_removed < n_bytes")
    whole = mapped(cut, "kept", "_text", "string", lambda: lambda rows: [kept.decode(errors="ignore") for kept in rows])
    changed = lambda new, old: F.when(F.col("n_removed") > 0, new).otherwise(F.col(old)).alias(old)
    whole = whole.drop("doc_id").withColumnRenamed("_given", "doc_id")
    new = {"text": F.col("_text"), "n_chars": F.length("_text").cast("long")}
    return whole.select(*(changed(new[c], c) if c in new else c for c in docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    rows = docs.withColumn("_digest", F.md5("text"))
    found = decontaminate.find(rows, read(spark, base_dir, "benchmark"), "_digest").where("n_hit > 0").select("_digest").distinct()
    return rows.join(found, "_digest", "left_anti").select(docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document as little-endian unsigned 32-bit integers, and their number.
    Decoding them again must give the text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    coded = byte_bpe.roundtrip(docs, path)
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    checked = F.when(same, F.col("ids")).otherwise(F.raise_error(F.lit("decoded text differs")).cast("binary"))
    return coded.select("doc_id", "lang", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), checked.alias("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("repeated_text", cut_repeated_text),
    ("benchmark", drop_contaminated),
    ("tokens", tokenise),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, base_dir), f"corpus_{name}")
    return docs
