"""Remove long passages that an earlier document already holds, by a compacted De Bruijn graph.

Every run of ``window`` words that documents share is an edge of the graph. Edges that follow one another
are kept as one path: its length, a digest of its words and its source, the first place where these
words stand. Paths that may have edges in common are read again at their source and cut into edges. The
edges meet in a Spark join, and those that go on together at one source become paths again. A document's
stretch along a path is one repeated span.
"""

from __future__ import annotations

import sys
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendmood.llm.anchors import contents, different, least_of, run_hashes, shared_anchors, stretches
from trendmood.llm.store import free, keep, mapped, read
from trendmood.session import ship_with_functions

ship_with_functions(sys.modules[__name__])

GRAM = 5  # words of an anchor
LONGEST_PATH = 840  # edges; most short periods divide it, so that text that repeats itself for long is cut alike


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word; words are parted by ASCII white space."""
    from xxhash import xxh64_intdigest

    return np.array(list(map(xxh64_intdigest, text.encode().split())), np.uint64)


def _cutter(window: int):
    gram = min(GRAM, window)

    def cutter(text: str):
        words = text.encode().split()
        anchors = lambda: least_of(run_hashes(word_hashes(text), gram), window - gram + 1)
        return anchors, lambda start, stop: b" ".join(words[start : stop + window - 1])

    return cutter


def _edges(paths: DataFrame, window: int) -> DataFrame:
    """``edge`` (a digest of its words), ``key`` of its path, ``offset`` in it and ``source``, the path's first place."""

    def run(batches):
        from xxhash import xxh3_128_digest

        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                edges, sizes = [], []
                for segment in batch.column(1).to_pylist():
                    starts = [0, *accumulate(len(word) + 1 for word in segment.split(b" "))]
                    edges += [xxh3_128_digest(segment[a : b - 1]) for a, b in zip(starts, starts[window:])]
                    sizes.append(len(starts) - window)
                row = np.repeat(np.arange(len(sizes)), sizes)
                offset = np.arange(len(edges)) - (np.cumsum(sizes) - sizes)[row]
                yield pa.RecordBatch.from_arrays([
                    pa.array(edges, pa.binary()), batch.column(0).take(pa.array(row)), pa.array(offset), *(batch.column(i).take(pa.array(row)) for i in (2, 3)),
                ], names=["edge", "key", "offset", "first", "start"])

    made = paths.select("key", "segment", "first", "start").mapInArrow(run, "edge binary, key binary, offset long, first long, start long")
    return made.select("edge", "key", "offset", F.struct("first", (F.col("start") + F.col("offset")).alias("start")).alias("source"))


def spans(docs: DataFrame, window: int = 13) -> DataFrame:
    """Spans of words in windows that also start in a document with a smaller id.

    One row per span: ``doc_id``, ``start`` and ``stop`` (word positions, the second not included),
    ``source_id`` and ``source_start`` (where the same words stood first). Spans of one document may
    overlap. ``docs`` has a long ``doc_id`` and ``text``; rows without an id neither have spans nor
    are sources.
    """
    gram, cutter = min(GRAM, window), _cutter(window)
    common = shared_anchors(docs, lambda text: run_hashes(word_hashes(text), gram), window - gram + 1)
    walked = keep(stretches(docs, common, cutter, LONGEST_PATH), "passage_walks")
    free(common)
    known = different(walked)
    whole = known.where("alone and first < last").select(
        "key", F.lit(0).cast("long").alias("offset"), F.col("windows").alias("edges"), F.col("first").alias("source_id"), F.col("start").alias("source_start"))
    paths = contents(docs, known.where("not alone").drop("alone"), cutter).dropDuplicates(["anchor", "key"])
    edges = keep(_edges(paths, window), "passage_edges")
    first = edges.groupBy("edge").agg(F.min("source").alias("source"))
    met = edges.drop("source").join(first, "edge").select("key", "offset", "source.*", (F.col("source.start") - F.col("offset")).alias("shift"))
    # Edges that follow one another both here and at one source make a path.
    order = Window.partitionBy("key", "first", "shift").orderBy("offset")
    joined = met.withColumn("run", F.col("offset") - F.row_number().over(order)).groupBy("key", "first", "shift", "run").agg(
        F.min("offset").alias("offset"), F.count("*").alias("edges"), F.min("start").alias("source_start"))
    paths = keep(joined.select("key", "offset", "edges", F.col("first").alias("source_id"), "source_start").unionByName(whole), "passage_paths")
    free(known, edges)
    start = F.col("start") + F.col("offset")
    found = keep(walked.join(paths, "key").where("source_id < doc_id").select(
        "doc_id", start.alias("start"), (start + F.col("edges") + window - 1).alias("stop"), "source_id", "source_start"), "passage_spans")
    free(walked, paths)
    return found


def remove(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with ``kept`` (the words outside the spans, joined by one blank), ``n_words`` and
    ``n_removed``. A null text has no words."""
    by_doc = found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("_spans"))

    def one(row):
        words = (row["text"] or "").encode().split()
        size = len(words)
        if row["_spans"]:
            step = np.zeros(size + 1, np.int64)
            for span in row["_spans"]:
                step[span["start"]] += 1
                step[span["stop"]] -= 1
            words = [words[i] for i in np.flatnonzero(np.cumsum(step[:-1]) == 0)]
        return {"kept": b" ".join(words).decode(), "n_words": size, "n_removed": size - len(words)}

    rows = docs.join(by_doc, "doc_id", "left").withColumn("_row", F.struct("text", "_spans")).drop("_spans")
    made = mapped(rows, "_row", "_made", "struct<kept: string, n_words: bigint, n_removed: bigint>", lambda: lambda rows: [one(r) for r in rows])
    return made.select(*(c for c in docs.columns if c not in ("kept", "n_words", "n_removed")), "_made.*")


def document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of each document that 13-word passages of earlier documents already hold."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    return remove(docs, spans(docs)).select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
