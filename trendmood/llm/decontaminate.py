"""Benchmark decontamination: find every passage of a benchmark item inside documents.

An item is cut into windows of consecutive words, and a document is contaminated where a whole
window occurs in it. This is a set join with prefix filtering: each window is a set of word
shingles, ordered by how rare they are in the documents, and a document that contains the window
must contain its rarest shingle. So shingles are counted first, only the rarest of each window are
joined with the documents, and places that hold one are compared word by word.

Everything is DataFrame work: no Python runs on the executors.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendmood.llm.store import keep, read

GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # ASCII other than digits and lower-case letters
SHINGLE = 3
#: Up to so many benchmark shingles (16 bytes each) are broadcast; more are joined by a shuffle.
BROADCAST_SHINGLES = 1_000_000


def words(text: Column) -> Column:
    """The words of a text, A-Z in lower case; none for a null."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(F.array_remove(F.split(lowered, GAPS), ""), F.array().cast("array<string>"))


def _bound(df: DataFrame, value: Column, name: str) -> DataFrame:
    """Add a column that is computed once per row, however often later steps name it."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def _shingles(df: DataFrame, column: str, sizes: list[int], outer: bool = False) -> DataFrame:
    """A row per position of the word array: ``pos`` from 0, ``size`` and ``shingle`` (a hash).

    Positions too close to the end for a size have a null shingle; ``outer`` keeps empty arrays.
    """
    following = [F.slice(column, i + 1, F.size(column)).alias(f"w{i}") for i in range(SHINGLE)]
    spread = (F.posexplode_outer if outer else F.posexplode)(F.arrays_zip(*following)).alias("pos", "at")
    rows = df.select("*", spread)
    hashed = lambda n: F.when(F.col(f"at.w{n - 1}").isNotNull(), F.xxhash64(*(f"at.w{i}" for i in range(n))))
    if len(sizes) == 1:
        return rows.select("*", F.lit(sizes[0]).alias("size"), hashed(sizes[0]).alias("shingle")).drop("at")
    each = F.inline(F.array(*(F.struct(F.lit(n).alias("size"), hashed(n).alias("shingle")) for n in sizes)))
    return rows.select("*", each).drop("at")


def windows(items: DataFrame, item: str, text: str, length: int) -> DataFrame:
    """``item`` and ``window``: every run of ``length`` words, or all words of a shorter item."""
    cut = _bound(items.select(F.col(item).alias("item"), F.col(text).alias("text")), words(F.col("text")), "words").where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1)))
    return cut.select("item", "words", F.explode(starts).alias("start")).select(
        "item", F.slice("words", F.col("start"), length).alias("window")
    ).distinct()


def _rarity(docs: DataFrame, shingles: DataFrame, sizes: list[int]) -> DataFrame:
    """``shingle`` and ``count``: how often each of ``shingles`` that occurs in ``docs`` does so."""
    rows = _shingles(docs.select(words(F.col("text")).alias("words")), "words", sizes).select("shingle")
    if shingles.count() <= BROADCAST_SHINGLES:
        return rows.join(F.broadcast(shingles), "shingle").groupBy("shingle").count()
    return rows.groupBy("shingle").count().join(shingles, "shingle", "left_semi")


def _places(docs: DataFrame, shingles: DataFrame, sizes: list[int], length: int) -> DataFrame:
    """A row for each place in ``docs`` that holds one of ``shingles``, with the words around it,
    and one ``first`` row for each document, which may hold no shingle (null)."""
    first = (F.coalesce("pos", F.lit(0)) == 0) & (F.col("size") == sizes[0])
    start = F.greatest(F.col("pos") - length, F.lit(0))
    around = [start.alias("around_start"), F.slice("words", start + 1, 2 * length).alias("around")]
    named = _bound(docs, words(F.col("text")), "words").select("id", F.md5("text").alias("text_key"), F.size("words").alias("n_words"), "words")
    kept = ["id", "text_key", "n_words", "pos", first.alias("first"), F.col("found").alias("shingle")]
    if shingles.count() <= BROADCAST_SHINGLES:
        known = F.broadcast(shingles.select(F.col("shingle").alias("found")))
        rows = _shingles(named, "words", sizes, outer=True)
        joined = rows.join(known, F.col("shingle") == F.col("found"), "left").where(F.col("found").isNotNull() | first)
        return joined.select(*kept, *(F.when(F.col("found").isNotNull(), c).alias(n) for c, n in zip(around, ("around_start", "around"))))
    # Too many to broadcast: positions alone are shuffled, then meet their document's words again.
    rows = _shingles(named, "words", sizes, outer=True).drop("words")
    joined = rows.join(shingles.select(F.col("shingle").alias("found")), F.col("shingle") == F.col("found"), "left")
    found = joined.where(F.col("found").isNotNull() | first).select(*kept)
    texts = named.select("text_key", "words").dropDuplicates(["text_key"])
    return found.join(texts, "text_key", "left").select(*found.columns, *around)


def find(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
         item_text: str = "text", length: int = 10) -> DataFrame:
    """One row per document: ``key``, ``n_words``, ``n_hit`` (words inside a window's occurrence)
    and ``items``, the sorted ids (as strings) of the items with occurring windows.

    Null and empty texts have no words; items without words or id match nothing.
    """
    cut = keep(windows(items.where(F.col(item).isNotNull()), item, item_text, length), "benchmark_windows")
    sizes = sorted(r[0] for r in cut.select(F.least(F.size("window"), F.lit(SHINGLE))).distinct().collect()) or [SHINGLE]
    distinct = cut.select("window").distinct()
    tokens = keep(
        _shingles(distinct, "window", sizes).where(
            F.col("shingle").isNotNull() & (F.col("size") == F.least(F.size("window"), F.lit(SHINGLE)))
        ).select("window", "pos", "shingle"), "benchmark_shingles",
    )
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    # The rarest shingle of each window is the prefix that a document must share. A window with a
    # shingle that no document has occurs nowhere.
    rarity = _rarity(texts, tokens.select("shingle").distinct(), sizes)
    order = F.struct(F.coalesce("count", F.lit(0)).alias("count"), "shingle", "pos")
    prefix = keep(
        tokens.join(rarity, "shingle", "left").groupBy("window").agg(F.min(order).alias("rarest")).where("rarest.count > 0").select(
            "window", F.col("rarest.shingle").alias("shingle"), F.col("rarest.pos").alias("offset")
        ), "benchmark_prefixes",
    )
    places = keep(_places(texts, prefix.select("shingle").distinct(), sizes, length), "benchmark_places")
    found = places.where(F.col("shingle").isNotNull())
    start, size = F.col("pos") - F.col("offset"), F.size("window")
    hits = keep(
        found.join(prefix, "shingle")
        .where((start >= 0) & (start + size <= F.col("n_words")))
        .where(F.slice("around", F.greatest(start - F.col("around_start"), F.lit(0)) + 1, size) == F.col("window"))
        .select("text_key", start.alias("start"), (start + size).alias("end"), "window").distinct(),
        "benchmark_hits",
    )
    covered = Window.partitionBy("text_key").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(covered), F.lit(0)))
    n_hit = hits.select("text_key", F.greatest(fresh, F.lit(0)).alias("fresh")).groupBy("text_key").agg(F.sum("fresh").alias("n_hit"))
    named = hits.select("text_key", "window").distinct().join(cut, "window").groupBy("text_key").agg(
        F.sort_array(F.collect_set(F.col("item").cast("string"))).alias("items")
    )
    return places.where("first").select(F.col("id").alias(key), "text_key", F.col("n_words").cast("long").alias("n_words")).join(
        n_hit.join(named, "text_key"), "text_key", "left"
    ).select(key, "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document repeats the benchmark, and a digest of the items it repeats."""
    return find(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
