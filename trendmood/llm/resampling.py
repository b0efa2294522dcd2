"""Draw documents that resemble a target text collection, by importance resampling.

Texts are compared by their word n-grams, hashed to a fixed number of buckets. The texts of a batch
are joined with a separator after each, one regular-expression pass finds all words, and a search in
the separators' places tells which n-grams would cross into the next text and do not count. The
buckets of the others are counted at once.
"""

from __future__ import annotations

import math
import re
import sys
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmood.llm.store import keep, read
from trendmood.operators.ordering import exclusive_running_sum
from trendmood.session import ship_with_functions

ship_with_functions(sys.modules[__name__])

JOINED_BYTES = 4_000_000  # texts are joined up to about so many bytes; a longer one stays whole
LONGEST_RUN = 3  # words of an n-gram
# A-Z become a-z; digits, letters and all bytes beyond ASCII make words, and the others part them.
PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
_WORD = re.compile(rb"[^ \0]+|\0")


class Checksums:
    """CRC-32 checksums of joined strings, from those of their parts."""

    def __init__(self):
        reduced = np.arange(256, dtype=np.uint32)
        for _ in range(8):
            reduced = np.where(reduced & 1, reduced >> 1 ^ np.uint32(0xEDB88320), reduced >> 1)
        self._tables = [self._powers(lambda sums: sums >> 8 ^ reduced[sums & 255])]

    @staticmethod
    def _powers(step) -> np.ndarray:
        """For 0 to 255 uses of ``step``, what each value of each of the four bytes turns into."""
        made = [np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]]
        for _ in range(255):
            made.append(step(made[-1]))
        return np.stack(made).ravel()

    def _apply(self, level: int, times: np.ndarray, sums: np.ndarray) -> np.ndarray:
        table, at = self._tables[level], times * 1024
        return table[at + (sums & 255)] ^ table[at + 256 + (sums >> 8 & 255)] ^ table[at + 512 + (sums >> 16 & 255)] ^ table[at + 768 + (sums >> 24)]

    def joined(self, first: np.ndarray, second: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Checksums of ``first`` followed by ``second``, which has ``lengths`` bytes."""
        level = 0
        while lengths.any():
            if level == len(self._tables):  # 256 steps of the level below
                once, rest = np.int64(1), np.int64(255)
                self._tables.append(self._powers(lambda sums: self._apply(level - 1, once, self._apply(level - 1, rest, sums))))
            first = self._apply(level, lengths & 255, first)
            lengths, level = lengths >> 8, level + 1
        return first ^ second


def features(texts: list[bytes | None], buckets: int, sums: Checksums) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of n-gram: the place in ``texts`` and the bucket of all n-grams."""
    words = _WORD.findall(b"".join([(text or b"").translate(PLAIN) + b"\0" for text in texts]))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    single = np.fromiter(map(crc32, words), np.uint32, len(words))
    ends = np.flatnonzero((lengths == 1) & (single == crc32(b"\0")))
    text = np.searchsorted(ends, np.arange(len(words)))
    left = ends[text] - np.arange(len(words))  # words from here to the end of the text
    blank, one = np.uint32(crc32(b" ")), np.ones(1, np.int64)
    run = single
    for size in range(1, LONGEST_RUN + 1):
        if size > 1:
            run = sums.joined(sums.joined(run[:-1], blank, one), single[size - 1 :], lengths[size - 1 :])
        inside = left[: len(run)] >= size
        yield text[: len(run)][inside], (run[inside] % np.uint32(buckets)).astype(np.int64)


def _groups(batches) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Rows whose texts (the last column) have about ``JOINED_BYTES`` bytes together."""
    for batch in batches:
        texts = batch.column(batch.num_columns - 1).to_pylist()
        group = np.cumsum([len(text or b"") for text in texts]) // JOINED_BYTES
        starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        for start, stop in zip(starts.tolist(), [*starts[1:].tolist(), len(texts)]):
            yield batch.slice(start, stop - start), texts[start:stop]


def bucket_counts(texts: DataFrame, buckets: int, text: str = "text") -> np.ndarray:
    """How many n-grams of all texts fall into each bucket."""

    def run(batches):
        sums, total = Checksums(), np.zeros(buckets, np.int64)
        for _, group in _groups(batches):
            for _, found in features(group, buckets, sums):
                total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = texts.select(F.col(text).cast("binary")).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for row in counts.collect():  # one row per bucket
        total[row.bucket] = row.n
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket, 1000 times the log of how much likelier it is in the target, rounded down;
    every bucket counts once more than it occurs."""
    s, t = (float(total.sum() + len(total)) for total in (corpus, target))
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(corpus.astype(float).tolist(), target.astype(float).tolist())], np.int64)


def weigh(docs: DataFrame, gain: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_words``, ``n_features`` and ``weight`` (the sum of its n-grams' gains) of each row."""

    def run(batches):
        sums = Checksums()
        for batch, group in _groups(batches):
            counts, weight = [], np.zeros(len(group), np.int64)
            for at, found in features(group, len(gain), sums):
                counts.append(np.bincount(at, minlength=len(group)))
                weight += np.bincount(at, gain[found], len(group)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts[0]), pa.array(sum(counts)), pa.array(weight)], names=schema)

    schema = [key, "n_words", "n_features", "weight"]
    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, F.col(text).cast("binary")).mapInArrow(run, f"`{key}` {kind}, n_words long, n_features long, weight long")


def draw(weighted: DataFrame, percent: int, least_words: int, seed: int, key: str = "doc_id") -> DataFrame:
    """Add ``score`` and ``rank`` to the rows of ``weigh``.

    The score is the weight plus noise that depends on ``seed`` and the key only, so that the highest
    scores are a sample without replacement, drawn by weight. Of the rows with ``least_words`` words
    ``percent`` in a hundred, rounded down, are drawn and ranked from 1; ties go to the smaller key.
    """
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit("")))
    share = (F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    scored = keep(weighted.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(share)))), "resampling_scores")
    able = scored.where(F.col("n_words") >= least_words)
    drawn = percent * able.count() // 100
    order = F.struct((-F.col("score")).alias("score"), F.col(key).isNull().alias("last"), F.col(key).alias("key"))
    placed = exclusive_running_sum(able.select("*", order.alias("_order"), F.lit(1).alias("_one")), "_order", "_one", "_before")
    rank = F.when(F.col("_before") < drawn, F.col("_before") + 1).cast("long")
    none = F.lit(None).cast("long")
    return placed.select(*scored.columns, rank.alias("rank")).unionByName(scored.where(F.col("n_words") < least_words).select("*", none.alias("rank")))


def document_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Draw the 5 % of documents that resemble the benchmark's texts, with every document's weight."""
    docs, target = read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark")
    gain = gains(*(bucket_counts(texts, 10_000) for texts in (docs, target)))
    return draw(weigh(docs, gain), percent=5, least_words=20, seed=42).select("doc_id", "n_features", "weight", "score", "rank")
