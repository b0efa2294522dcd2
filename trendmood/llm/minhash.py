"""MinHash near-duplicates by an inverted join on the coordinates of signatures.

Each text is a set of word shingles, and its signature keeps the smallest hash of the set under each of
many hash functions. Texts are posted under every coordinate-value pair. Pairs rarely met come first,
and a text is looked up under so many of them only that two texts with enough equal coordinates must
still meet. In a posting list all texts are compared with one of them, the hub; further comparisons
are made only between texts that this did not connect. A pair is linked if enough coordinates are
equal and the full sets are similar enough.

Lists of very many texts are left to an exact join on the rarest shingles of the full sets, where
texts meet only if they differ in few shingles.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmood.llm.anchors import mix, run_hashes
from trendmood.llm.components import components
from trendmood.llm.store import free, keep, read
from trendmood.session import ship_with_functions

ship_with_functions(sys.modules[__name__])

COORDINATES = 48
#: Equal coordinates that a pair needs. Texts of similarity 0.85 have fewer once in 10^8 pairs.
MATCHES = 25
CROWD = 20  # texts of a posting list, beyond which shingles are joined instead
CLASS = 1.04  # sets of one size class differ in size by up to so much
HUB_ROWS = 1_000  # pairs of one hub that are compared in one place


def shingles(text: bytes | None, size: int = 5) -> np.ndarray:
    """The distinct hashes of a text's word shingles, in order. A-Z count as lower case; ASCII white space
    parts words; a text of fewer words is one shingle, and one without words has none."""
    from xxhash import xxh64_intdigest

    words = np.array(list(map(xxh64_intdigest, (text or b"").lower().split())), np.uint64)
    return np.unique(run_hashes(words, min(size, len(words)))) if len(words) else words


def signature(items: np.ndarray) -> np.ndarray:
    """The smallest hash under each function, marked with the function's number in its low bits."""
    least = np.empty(COORDINATES, np.uint64)
    mark = np.uint64(63)
    for at in range(COORDINATES):
        least[at] = mix(items + np.uint64((at * 0x9E3779B97F4A7C15 + 1) % 2**64)).min() & ~mark | np.uint64(at)
    return least.view(np.int64)


def _signed(docs: DataFrame, size: int, wanted: str) -> DataFrame:
    """``id``, ``set_key`` (a digest of the text's shingles), ``n_shingles`` and, as ``wanted`` says, the
    ``signature`` or also the ``items``; texts without words have null instead of a digest."""

    def run(batches):
        from xxhash import xxh3_128_digest

        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                sets = [shingles(text, size) for text in batch.column(1).to_pylist()]
                made = [batch.column(0), pa.array([xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                        pa.array([len(s) for s in sets], pa.int64()), pa.array([signature(s) if len(s) else None for s in sets], pa.list_(pa.int64()))]
                if wanted == "items":
                    made.append(pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())))
                yield pa.RecordBatch.from_arrays(made, names=names)

    names = ["id", "set_key", "n_shingles", "signature", "items"][: 5 if wanted == "items" else 4]
    kind = docs.schema["id"].dataType.simpleString()
    lists = ", ".join(f"{name} array<long>" for name in names[3:])
    return docs.select("id", F.col("text").cast("binary")).mapInArrow(run, f"id {kind}, set_key binary, n_shingles long, {lists}")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a``, ``b`` with enough equal coordinates and similar full sets. Many pairs may
    have one ``b``; its set is then sent to several places."""
    pairs = keep(pairs.distinct(), "minhash_pairs")
    places = pairs.groupBy("b").agg(F.ceil(F.count("*") / HUB_ROWS).cast("int").alias("places"))
    hubs = sets.join(places, F.col("set_key") == F.col("b")).select(
        "b", F.explode(F.sequence(F.lit(1), "places")).alias("place"), F.col("signature").alias("signature_b"), F.col("items").alias("items_b"))
    ours = sets.select(F.col("set_key").alias("a"), "signature", "items")
    dealt = pairs.join(places, "b").withColumn("place", F.pmod(F.xxhash64("a"), "places").cast("int") + 1).drop("places")

    def run(batches):
        for batch in batches:
            kept = []
            for at in range(len(batch)):
                one, other, left, right = (batch.column(i)[at].values.to_numpy() for i in range(2, 6))
                if (one == other).sum() >= MATCHES:
                    both = len(np.intersect1d(left, right, assume_unique=True))
                    if 100 * both >= percent * (len(left) + len(right) - both):
                        kept.append(at)
            yield batch.select(["a", "b"]).take(pa.array(kept, pa.int64()))

    whole = dealt.join(ours, "a").join(hubs, ["b", "place"]).select("a", "b", "signature", "signature_b", "items", "items_b")
    made = keep(whole.mapInArrow(run, "a binary, b binary"), "minhash_links")
    free(pairs)
    return made


def _met(posts: DataFrame, sets: DataFrame, percent: int, possible=None) -> DataFrame:
    """Links ``a``, ``b`` that connect the same texts as all links between texts with a common ``key``.

    ``posts`` has ``key``, ``set_key``, ``n_shingles`` and ``place``, the number of rarer keys that the text
    has. ``possible`` says of two rows' sizes and places whether the texts may be similar enough.
    """
    row = F.struct("place", "set_key", "n_shingles")

    def may(a: Column, b: Column) -> Column:
        sizes = (100 * a.n_shingles >= percent * b.n_shingles) & (100 * b.n_shingles >= percent * a.n_shingles)
        return sizes & possible(a, b) if possible else sizes

    hubs = posts.groupBy("key").agg(F.min(row).alias("hub"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    listed = keep(posts.select("key", row.alias("own")).join(hubs, "key").where("own.set_key <> hub.set_key"), "minhash_lists")
    star = listed.where(may(F.col("own"), F.col("hub"))).select(F.col("own.set_key").alias("a"), F.col("hub.set_key").alias("b"))
    star = _confirmed(star, sets, percent)
    roots = components(star)
    named = lambda name, group: roots.select(F.col("node").alias(name), F.col("root").alias(group))
    grouped = listed.select("key", "own", "own.set_key", F.col("hub.set_key").alias("hub")).join(named("set_key", "group"), "set_key", "left").join(named("hub", "_hub"), "hub", "left")
    group, hub = F.coalesce("group", "set_key"), F.coalesce("_hub", "hub")
    apart = keep(grouped.select("key", "own", group.alias("group"), (group != hub).alias("outside")), "minhash_groups")
    # A text that the hub did not connect is compared with those of the list that are in other groups.
    pair = apart.where("outside").alias("x").join(apart.alias("y"), (F.col("x.key") == F.col("y.key")) & (F.col("x.group") != F.col("y.group"))
        & ((F.col("x.own.set_key") < F.col("y.own.set_key")) | ~F.col("y.outside")) & may(F.col("x.own"), F.col("y.own")))
    more = _confirmed(pair.select(F.col("x.own.set_key").alias("a"), F.col("y.own.set_key").alias("b")), sets, percent)
    free(listed, apart)
    return star.unionByName(more)


def _rarest_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Posts of full sets for an exact join. Sets of ``a`` and ``b`` shingles that are similar enough share
    at least ``percent / (100 + percent) * (a + b)`` of them. In one order, rare shingles first, they hence share
    one of the first few. How few depends on both sizes, so a key also names the two size classes."""
    share = percent / (100 + percent)
    slots = 1 << 16  # shingles with one remainder are counted together, which is enough to tell common ones
    seen = np.zeros(slots, np.int64)
    for slot, n in sets.select(F.explode("items").alias("item")).groupBy(F.pmod("item", F.lit(slots)).alias("slot")).count().collect():
        seen[slot] = n
    reach = math.ceil(math.log(100 / percent) / math.log(CLASS)) + 1

    def run(batches):
        for batch in batches:
            keys, rows, places = [], [], []
            for at, found in enumerate(batch.column(2)):
                items = found.values.to_numpy()
                size, own = len(items), int(math.log(len(items)) / math.log(CLASS))
                first = items[np.lexsort((items, seen[items % slots]))][: size - math.ceil(size * percent / 100 - 1e-6) + 1].view(np.uint64)
                for other in range(max(own - reach, 0), own + reach + 1):
                    smallest = max(CLASS**other * (1 - 1e-9), size * percent / 100)
                    few = size - math.ceil(share * (size + smallest) - 1e-6) + 1
                    if few > 0:
                        pair = np.uint64(min(own, other) << 20 | max(own, other))
                        keys.append(mix(first[:few] + mix(np.array([pair]))))
                        places.append(np.arange(len(keys[-1])))
                        rows.append(np.full(len(keys[-1]), at))
            row = pa.array(np.concatenate(rows)) if rows else pa.array([], pa.int64())
            flat = lambda parts: pa.array(np.concatenate(parts).view(np.int64)) if parts else pa.array([], pa.int64())
            yield pa.RecordBatch.from_arrays([flat(keys), batch.column(0).take(row), batch.column(1).take(row), flat(places)], names=["key", "set_key", "n_shingles", "place"])

    return sets.select("set_key", "n_shingles", "items").mapInArrow(run, "key long, set_key binary, n_shingles long, place long")


def _early(percent: int):
    """Whether two sets that first meet at these places can still share enough shingles."""
    def possible(a: Column, b: Column) -> Column:
        least = F.ceil(percent / (100 + percent) * (a.n_shingles + b.n_shingles) - 1e-6)
        return (a.place <= a.n_shingles - least) & (b.place <= b.n_shingles - least)

    return possible


def groups(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 85, crowd: int = CROWD) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Rows belong together when links join them: two texts are linked if their sets of ``size``-word
    shingles have ``percent`` in a hundred in common. ``component_id`` is the smallest key of the group
    (null if no row of it has one). Null texts and texts without words are linked with nothing.
    """
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    rows = keep(_signed(docs, size, "signature"), "minhash_rows")
    posts = rows.where("set_key is not null").select("set_key", "n_shingles", "signature").dropDuplicates(["set_key"]).select("set_key", "n_shingles", F.explode("signature").alias("key"))
    posts = keep(posts, "minhash_posts")
    common = posts.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    # Coordinate-value pairs of one text only come first, then the rarer ones.
    found = posts.join(common, "key").groupBy("set_key", "n_shingles").agg(F.sort_array(F.collect_list(F.struct("n", "key"))).alias("_found")).where(F.size("_found") >= MATCHES)
    first = keep(found.select(
        "set_key", "n_shingles", F.size("_found").alias("_n"), F.posexplode(F.slice("_found", F.lit(1), F.size("_found") - MATCHES + 1)).alias("_at", "_one")
    ).select("set_key", "n_shingles", (COORDINATES - F.col("_n") + F.col("_at")).cast("long").alias("place"), F.col("_one.key").alias("key"), F.col("_one.n").alias("n")), "minhash_first")
    free(posts)

    able = first.select("set_key").distinct()
    holders = rows.join(able, "set_key").groupBy("set_key").agg(F.min("id").alias("id")).select(F.col("set_key").alias("_wanted"), F.col("id").alias("_id"))
    again = _signed(docs.join(holders, docs["id"].eqNullSafe(F.col("_id")), "left_semi"), size, "items")
    sets = keep(again.join(able, "set_key", "left_semi").drop("id").dropDuplicates(["set_key"]), "minhash_sets")

    links = _met(first.where(F.col("n") <= crowd), sets, percent)
    crowded = sets.join(first.where(F.col("n") > crowd).select("set_key").distinct(), "set_key", "left_semi")
    if not crowded.isEmpty():
        links = links.unionByName(_met(keep(_rarest_shingles(crowded, percent), "minhash_shingles"), sets, percent, _early(percent)))
    roots = components(links).select(F.col("node").alias("set_key"), "root")

    named = rows.groupBy("set_key").agg(F.min("id").alias("_first")).where("set_key is not null").join(roots, "set_key", "left").select(
        "set_key", "_first", F.coalesce("root", "set_key").alias("root"))
    least = named.join(named.groupBy("root").agg(F.min("_first").alias("component_id")), "root").select("set_key", "component_id")
    return rows.join(least, "set_key", "left").select(
        F.col("id").alias(key), "n_shingles", F.when(F.col("set_key").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one that stays."""
    found = groups(read(spark, base_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))
