"""SimHash near-duplicates by meet-in-the-middle ball hashing.

Two fingerprints at most ``distance`` bits apart share a value within half that distance of each.
So every distinct fingerprint is sent to all values within half the distance, and fingerprints that
meet are linked after their bits are compared.
"""

from __future__ import annotations

import sys
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmood.llm.components import components
from trendmood.llm.store import keep, mapped, partitions, read
from trendmood.session import ship_with_functions

ship_with_functions(sys.modules[__name__])

SEED = 42


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of the text's word shingles, repeats included, as a signed 64-bit integer.

    A-Z count as lower case; words are parted by ASCII white space. A text of fewer words is one
    shingle; one without words has fingerprint zero. A bit is set if it is in over half the hashes.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.array([xxh64_intdigest(s, SEED) for s in shingles], "<u8")
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 50_000):
        part = hashes[start : start + 50_000].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3) -> DataFrame:
    """``docs`` with ``text`` replaced by the long column ``fingerprint``."""
    make = lambda: lambda texts: [fingerprint(value, shingle) for value in texts]
    return mapped(docs, text, "fingerprint", "long", make).drop(text)


def links(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct fingerprints that lie at most ``distance`` (an even number)
    bits apart and connect the same groups as all such pairs do.

    Fingerprints that meet at a value are all within ``distance`` of each other, so linking each
    to the smallest of them loses no connection and writes no pairs within a group.
    """
    if distance % 2:
        raise ValueError("the distance must be even")
    masks = [sum(1 << bit for bit in bits) for size in range(distance // 2 + 1) for bits in combinations(range(64), size)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    # A fixed number of partitions, since each small row becomes very many.
    met = prints.select("fingerprint").distinct().repartition(partitions(prints.sparkSession), "fingerprint").select(
        "fingerprint", F.explode(F.array(*map(F.lit, signed))).alias("mask")
    ).select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("value"))
    hubs = keep(
        met.groupBy("value").agg(F.min("fingerprint").alias("b"), F.max("fingerprint").alias("_most")).where("b < _most").drop("_most"),
        "simhash_hubs",
    )
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    return met.join(hubs, "value").select(F.col("fingerprint").alias("a"), "b").where("a <> b").distinct().where(close)


def groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 2) -> DataFrame:
    """``key``, ``fingerprint``, ``root`` and ``component_id`` of every row of ``docs``.

    Rows belong together when links of at most ``distance`` bits join their fingerprints.
    ``root`` is the group's smallest fingerprint, ``component_id`` its smallest key (null if no
    row of it has one). Null and empty texts have fingerprint zero and link like any other.
    """
    prints = keep(fingerprints(docs.select(F.col(key), F.col(text).alias("text")), "text", shingle), "simhash_prints")
    roots = components(links(prints, distance)).withColumnRenamed("node", "fingerprint")
    firsts = prints.groupBy("fingerprint").agg(F.min(key).alias("_first")).join(roots, "fingerprint", "left").select(
        "fingerprint", "_first", F.coalesce("root", "fingerprint").alias("root")
    )
    named = firsts.join(firsts.groupBy("root").agg(F.min("_first").alias("component_id")), "root").drop("_first")
    return prints.join(named, "fingerprint").select(key, "fingerprint", "root", "component_id")


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document (three words, two bits)."""
    return groups(read(spark, base_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
