"""Dictionary segmentation of Han text, by longest match or into the most probable words.

Spark splits each text into maximal Han runs and other letter-and-digit runs in the JVM. Han
runs are then segmented in a pandas UDF. Longest match goes from left to right and takes the longest lexicon
word that fits in the run, else one character. The most probable cut is the one whose words are the
most frequent together, found over all cuts of the run. A lexicon of checked size
reaches the executors as one broadcast variable. Of a larger one each row gets only the words that
occur in its text, found by a join.

The functions that run on executors travel there by value.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmood.functions import text as tx
from trendmood.session import materialize, ship_with_functions

MAX_LEXICON_WORDS = 500_000  # held by every Python worker, about 100 bytes each
_HAN_WORD = r"^\p{IsHan}+$"
_RUN_PATTERN = r"\p{IsHan}+|[\p{L}\p{Nd}&&[^\p{IsHan}]]+"
_HAN_START = r"^\p{IsHan}"


def longest_match(run: str, words, max_len: int) -> list[str]:
    """Segment one Han run: longest lexicon word at each position, else a single character."""
    out = []
    i, n = 0, len(run)
    while i < n:
        step = 1
        for size in range(min(max_len, n - i), 1, -1):
            if run[i:i + size] in words:
                step = size
                break
        out.append(run[i:i + step])
        i += step
    return out


def most_probable(run: str, costs: dict, max_len: int) -> list[str]:
    """The cut of one Han run with the smallest sum of costs; of equal ones, the longer first pieces.

    ``costs`` has a cost for every word, and one under the empty string for characters it lacks.
    """
    unknown, n = costs.get("", 0), len(run)
    best, step = [0] * (n + 1), [1] * n
    for i in range(n - 1, -1, -1):
        best[i] = costs.get(run[i], unknown) + best[i + 1]
        for size in range(2, min(max_len, n - i) + 1):
            cost = costs.get(run[i:i + size])
            if cost is not None and cost + best[i + size] <= best[i]:
                best[i], step[i] = cost + best[i + size], size
    out, i = [], 0
    while i < n:
        out.append(run[i:i + step[i]])
        i += step[i]
    return out


def word_costs(lexicon: DataFrame) -> DataFrame:
    """``word`` and ``cost``, a million times the negative log of the word's share of all frequencies.

    A word listed several times has its largest frequency, and at least 1. The empty word gives the cost of
    characters that the lexicon lacks.
    """
    words = lexicon.groupBy("word").agg(F.greatest(F.coalesce(F.max("freq"), F.lit(1)), F.lit(1)).alias("f"))
    total = float(words.agg(F.sum("f")).first()[0] or 1)
    lacking = lexicon.sparkSession.createDataFrame([("", 1)], "word string, f long")
    return words.where("word <> ''").unionByName(lacking).select("word", F.round(F.log(F.lit(total) / F.col("f")) * 1_000_000).cast("long").alias("cost"))


def segment_runs(df: DataFrame, text_col: str, lexicon: DataFrame, out_col: str = "tokens",
                 max_words: int = MAX_LEXICON_WORDS, probable: bool = False) -> DataFrame:
    """Add ``out_col``: tokens of ``text_col`` with Han runs segmented by the lexicon, by longest match or,
    if ``probable``, into the most probable words by the lexicon's frequencies.

    Outside Han runs the tokens are the letter-and-digit runs of the text. Lexicon words that
    are not purely Han, or shorter than two characters, can never change a segmentation and are
    left out; repeated words count once.
    """
    spark = df.sparkSession
    if probable:
        words_df = word_costs(lexicon).where((F.col("word") == "") | F.col("word").rlike(_HAN_WORD))
    else:
        words_df = lexicon.select("word", F.lit(0).cast("long").alias("cost")).where(F.col("word").rlike(_HAN_WORD) & (F.length("word") >= 2)).distinct()
    runs = F.regexp_extract_all(F.col(text_col), F.lit(_RUN_PATTERN), 0)
    if words_df.count() <= max_words:
        words = {r.word: r.cost for r in words_df.collect()}
        own = F.lit(None).cast("array<struct<word: string, cost: bigint>>")
    else:
        words = {r.word: r.cost for r in words_df.where("word = ''").collect()}
        df = _with_own_words(df, runs, words_df)
        own = F.col("_own_words")
    cut = most_probable if probable else longest_match
    shared = spark.sparkContext.broadcast((words, max((len(w) for w in words), default=1)))
    ship_with_functions(sys.modules[__name__])

    @F.pandas_udf("array<string>")
    def segment(runs: pd.Series, han: pd.Series, own: pd.Series) -> pd.Series:
        out = []
        for run_list, han_list, own_words in zip(runs, han, own):
            lex, longest = shared.value
            if own_words is not None:
                lex = lex | {w["word"]: w["cost"] for w in own_words}
                longest = max(map(len, lex), default=1)
            if run_list is None:
                out.append(None)
                continue
            toks: list[str] = []
            for run, is_han in zip(run_list, han_list):
                if is_han:
                    toks.extend(cut(run, lex, longest))
                else:
                    toks.append(run)
            out.append(toks)
        return pd.Series(out, dtype=object)

    han = F.transform(runs, lambda r: r.rlike(_HAN_START))
    return df.withColumn(out_col, segment(runs, han, own)).drop("_own_words")


def with_text_terms(df: DataFrame, text_col: str, profile: str, lexicon: DataFrame | None = None,
                    out_col: str = "terms") -> DataFrame:
    """Add ``out_col``: the lower-cased all-letter tokens of the cleaned text, before stop-word removal.

    Han text gives single characters, or dictionary words when a ``lexicon`` is given.
    """
    if lexicon is None:
        return df.withColumn(out_col, tx.prepared_terms(F.col(text_col), profile))
    cleaned = df.withColumn("_cleaned", tx.clean(F.col(text_col), profile))
    split = segment_runs(cleaned, "_cleaned", lexicon, "_tokens")
    letters = tx.join_tokens(tx.alpha_tokens(F.col("_tokens")))
    return split.withColumn(out_col, tx.split_terms(letters)).drop("_cleaned", "_tokens")


def _with_own_words(df: DataFrame, runs: Column, words: DataFrame) -> DataFrame:
    """Add ``_own_words``: the lexicon words that occur in each row's Han runs. Every substring up
    to the longest word's length is looked up by a join, so the lexicon may have any size."""
    keyed = materialize(df.withColumn("_rid", F.monotonically_increasing_id()), "segment-rows")
    longest = words.agg(F.max(F.length("word"))).first()[0]
    run = keyed.select("_rid", F.explode(F.array_distinct(runs)).alias("_run")).where(F.col("_run").rlike(_HAN_WORD))
    starts = run.select("*", F.explode(F.sequence(F.lit(1), F.length("_run"))).alias("_start"))
    most = F.least(F.lit(longest), F.length("_run") - F.col("_start") + 1)
    parts = starts.select("*", F.explode(F.sequence(F.lit(1), most)).alias("_size")).select(
        "_rid", F.substring(F.col("_run"), F.col("_start"), F.col("_size")).alias("word")
    )
    own = parts.distinct().join(words, "word").groupBy("_rid").agg(F.collect_list(F.struct("word", "cost")).alias("_own_words"))
    return keyed.join(own, "_rid", "left").withColumn(
        "_own_words", F.coalesce("_own_words", F.array().cast("array<struct<word: string, cost: bigint>>"))).drop("_rid")
