"""Corpus and text jobs over a folder of stored tables.

Every job is a function ``(spark, base_dir)`` returning a lazy DataFrame; ``base_dir`` holds one
parquet table per name (``train_lines``, ``test_lines``, ``stopword_lines``, ``lexicon``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendmood.functions import text as tx
from trendmood.operators.segment import segment_runs, with_text_terms
from trendmood.operators.terms import remove_stopwords
from trendmood.sources import corpus as cp
from trendmood.sources.tables import read_table

SPLITS = (("train", "train_lines"), ("test", "test_lines"))


def corpus_lines(spark: SparkSession, base_dir: str, split: str) -> DataFrame:
    return read_table(spark, base_dir, dict(SPLITS)[split])


def documents(spark: SparkSession, base_dir: str, split: str, binary_only: bool = True) -> DataFrame:
    """Parsed documents ``split, doc_id, label, text`` of one split."""
    return cp.corpus_documents(corpus_lines(spark, base_dir, split), split, binary_only=binary_only)


def stop_words(spark: SparkSession, base_dir: str) -> DataFrame:
    return cp.stopwords(read_table(spark, base_dir, "stopword_lines"))


def with_terms(docs: DataFrame, words: DataFrame, profile: str = "service", text_col: str = "text",
               removed_col: str | None = None) -> DataFrame:
    """Add ``terms``: lower-cased all-letter tokens of the cleaned text, stop words removed."""
    staged = docs.withColumn("_raw_terms", tx.prepared_terms(F.col(text_col), profile))
    return remove_stopwords(staged, "_raw_terms", words, "terms", removed_col).drop("_raw_terms")


def model_documents(spark: SparkSession, base_dir: str, split: str, profile: str = "service") -> DataFrame:
    """Usable documents (label 0 or 1) of a split with their model terms."""
    return with_terms(documents(spark, base_dir, split), stop_words(spark, base_dir), profile)


def term_occurrences(docs: DataFrame, words: DataFrame, profile: str = "service", text_col: str = "text",
                     keep: tuple[str, ...] = (), marker: bool = False,
                     lexicon: DataFrame | None = None) -> DataFrame:
    """One row per model-term occurrence (``keep`` columns and ``term``), stop words removed.

    Stop words leave through an anti join on the exploded terms; the stop-word table is small,
    so the planner broadcasts it by its measured size and no shuffle of the occurrences happens.
    With ``marker`` every document also yields one row with a null term, so that per-document
    counts survive in the same rows (documents without terms included).
    """
    if lexicon is None:
        terms = tx.prepared_terms(F.col(text_col), profile)
    else:
        docs = with_text_terms(docs, text_col, profile, lexicon, "_terms")
        # for a bare column Spark would test for empty arrays first, and segment every text twice
        terms = F.concat("_terms", F.array().cast("array<string>"))
    if marker:
        terms = F.concat(terms, F.array(F.lit(None).cast("string")))
    occ = docs.select(*keep, F.explode(terms).alias("term"))
    return occ.join(words.select(F.col("word").alias("term")), "term", "left_anti")


def training_occurrences(spark: SparkSession, base_dir: str, keep: tuple[str, ...] = ("label",),
                         marker: bool = False, profile: str = "service", lexicon: DataFrame | None = None,
                         split: str = "train") -> DataFrame:
    """Model-term occurrences of the usable training documents."""
    return term_occurrences(documents(spark, base_dir, split), stop_words(spark, base_dir), profile,
                            keep=keep, marker=marker, lexicon=lexicon)


def distinct_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct text among parsed documents of both splits, any label."""
    return corpus_scan(spark, base_dir).select("text").distinct()


# ---- jobs -------------------------------------------------------------------------------------

def corpus_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse both corpus files into ``split, doc_id, label, text``; unparsable lines are skipped."""
    parts = [cp.corpus_documents(corpus_lines(spark, base_dir, s), s) for s, _ in SPLITS]
    return parts[0].unionByName(parts[1])


def corpus_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine of corpus lines that are not usable documents, with the reason."""
    parts = [cp.corpus_rejects(corpus_lines(spark, base_dir, s), s) for s, _ in SPLITS]
    return parts[0].unionByName(parts[1])


def stopword_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stop-word file as distinct stripped words."""
    return stop_words(spark, base_dir)


def _cleaned(spark: SparkSession, base_dir: str, profile: str) -> DataFrame:
    return distinct_texts(spark, base_dir).select("text", tx.clean(F.col("text"), profile).alias("cleaned"))


def clean_service(spark: SparkSession, base_dir: str) -> DataFrame:
    """The service cleaning profile applied to every distinct corpus text."""
    return _cleaned(spark, base_dir, "service")


def clean_notebook(spark: SparkSession, base_dir: str) -> DataFrame:
    """The notebook cleaning profile applied to every distinct corpus text."""
    return _cleaned(spark, base_dir, "notebook")


def clean_standard(spark: SparkSession, base_dir: str) -> DataFrame:
    """The repaired standard cleaning rules applied to every distinct corpus text."""
    return _cleaned(spark, base_dir, "standard")


def tokenize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dictionary-free tokens of every distinct corpus text."""
    return distinct_texts(spark, base_dir).select("text", tx.tokens(F.col("text")).alias("tokens"))


def tokenize_lexicon(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every distinct corpus text with Han runs segmented by longest lexicon match."""
    lexicon = read_table(spark, base_dir, "lexicon")
    texts = distinct_texts(spark, base_dir)
    return segment_runs(texts, "text", lexicon, "tokens")


def segment_probable(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every distinct corpus text with Han runs cut into their most probable words."""
    lexicon = read_table(spark, base_dir, "lexicon")
    return segment_runs(distinct_texts(spark, base_dir), "text", lexicon, "tokens", probable=True)


def prepare_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Service-cleaned, tokenised, all-letter text joined with spaces, per distinct text."""
    return distinct_texts(spark, base_dir).select("text", tx.prepared(F.col("text"), "service").alias("prepared"))


def stopword_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model terms per distinct text after lower-casing and stop-word removal."""
    return with_terms(distinct_texts(spark, base_dir), stop_words(spark, base_dir), "service",
                      removed_col="n_removed").select("text", "terms", "n_removed")


def preview(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` prepared training documents in id order."""
    docs = documents(spark, base_dir, "train").select(
        "doc_id", "label", tx.prepared(F.col("text"), "service").alias("prepared")
    )
    is_int = F.col("doc_id").rlike(r"\A[+-]?[0-9]+\z")
    keys = [
        F.when(is_int, 0).otherwise(1),
        F.when(is_int, F.col("doc_id").try_cast("decimal(38,0)")),
        F.when(~is_int, F.col("doc_id")),
        F.col("prepared"),
        F.col("label"),
    ]
    named = docs.select("*", *[k.alias(f"_k{i}") for i, k in enumerate(keys)])
    order = [F.col(f"_k{i}").asc_nulls_first() for i in range(len(keys))]
    top = named.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "doc_id", "label", "prepared",
    )


def label_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training texts that occur with both labels."""
    return (
        documents(spark, base_dir, "train")
        .groupBy("text")
        .agg(F.count(F.when(F.col("label") == 1, 1)).alias("n_pos"),
             F.count(F.when(F.col("label") == 0, 1)).alias("n_neg"))
        .where((F.col("n_pos") > 0) & (F.col("n_neg") > 0))
    )


def train_test_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Texts present in both the training and the test file."""
    both = documents(spark, base_dir, "train").unionByName(documents(spark, base_dir, "test"))
    return (
        both.groupBy("text")
        .agg(F.count(F.when(F.col("split") == "train", 1)).alias("n_train"),
             F.count(F.when(F.col("split") == "test", 1)).alias("n_test"))
        .where((F.col("n_train") > 0) & (F.col("n_test") > 0))
    )


# ---- reference SQL ----------------------------------------------------------------------------
# The same results in plain SQL (DuckDB dialect, one view per table), used to test the jobs above.

_PARSED_LINES_SQL = r"""
lines AS (
    SELECT 'train' AS split, line FROM train_lines
    UNION ALL SELECT 'test' AS split, line FROM test_lines
),
first_comma AS (SELECT split, line, instr(line, ',') AS c1 FROM lines),
second_comma AS (
    SELECT split, line, c1,
           CASE WHEN c1 > 0 THEN instr(substr(line, c1 + 1), ',') ELSE 0 END AS c2
    FROM first_comma
),
fields AS (
    SELECT split, line, c1 > 0 AND c2 > 0 AS has_fields,
           substr(line, 1, c1 - 1) AS doc_id,
           trim(substr(line, c1 + 1, c2 - 1), ' ' || chr(9)) AS label_text,
           substr(line, c1 + c2 + 1) AS text
    FROM second_comma
),
parsed AS (
    SELECT split, line, has_fields, doc_id, text,
           CASE WHEN has_fields AND regexp_full_match(label_text, '[+-]?[0-9]+')
                THEN TRY_CAST(label_text AS INTEGER) END AS label
    FROM fields
)
"""

CORPUS_SCAN_SQL = "WITH " + _PARSED_LINES_SQL + """
SELECT split, doc_id, label, text FROM parsed WHERE label IS NOT NULL
"""

CORPUS_REJECTS_SQL = "WITH " + _PARSED_LINES_SQL + """
SELECT split, line,
       CASE WHEN NOT has_fields THEN 'too_few_fields'
            WHEN label IS NULL THEN 'bad_label'
            ELSE 'label_out_of_range' END AS reason
FROM parsed
WHERE NOT has_fields OR label IS NULL OR label NOT IN (0, 1)
"""

# White space as Python's str.strip() sees it.
_WS_CLASS = (r"[\t\n\x{0b}\x{0c}\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
             r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")

STOPWORD_SCAN_SQL = f"""
SELECT DISTINCT word FROM (
    SELECT regexp_replace(line, '^{_WS_CLASS}+|{_WS_CLASS}+$', '', 'g') AS word FROM stopword_lines
) WHERE word <> ''
"""

LABEL_CONFLICTS_SQL = "WITH " + _PARSED_LINES_SQL + """
SELECT text, count(*) FILTER (WHERE label = 1) AS n_pos, count(*) FILTER (WHERE label = 0) AS n_neg
FROM parsed WHERE split = 'train' AND label IN (0, 1)
GROUP BY text HAVING n_pos > 0 AND n_neg > 0
"""

TRAIN_TEST_OVERLAP_SQL = "WITH " + _PARSED_LINES_SQL + """
SELECT text, count(*) FILTER (WHERE split = 'train') AS n_train,
       count(*) FILTER (WHERE split = 'test') AS n_test
FROM parsed WHERE label IN (0, 1)
GROUP BY text HAVING n_train > 0 AND n_test > 0
"""
