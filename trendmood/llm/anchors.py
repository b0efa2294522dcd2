"""Anchors: a sparse set of short strings that any two equal windows have in common.

The anchor of a window is the smallest hash among the short strings (grams) inside it. Equal windows
have equal anchors, and neighbouring windows mostly share one, so asking which anchors more than
one document has leaves few windows to compare in full. Neighbouring windows with one anchor form a
stretch. Only its place and a digest of its content are stored; the content is read again where
different stretches share an anchor.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmood.llm import pieces
from trendmood.llm.store import free, keep
from trendmood.session import ship_with_functions

ship_with_functions(sys.modules[__name__])
ship_with_functions(pieces)

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly; distinct values stay distinct."""
    values = (values ^ values >> np.uint64(32)) * _ODD
    return (values ^ values >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) ^ np.uint64(0x2545F4914F6CDD1D)


def run_hashes(tokens: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` tokens (64-bit values), from those of shorter runs."""
    if len(tokens) < length:
        return tokens[:0]
    power, size, made, covered = tokens, 1, None, 0
    while True:
        if length & size:
            if made is None:
                made, covered = power, size
            else:
                n = len(power) - covered
                made, covered = mix(made[:n] * _ODD + power[covered:]), covered + size
        if covered == length:
            return made[: len(tokens) - length + 1]
        power, size = mix(power[:-size] * _ODD + power[size:]), size * 2


def least_of(grams: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values: given the hashes of all grams, the anchor
    of every window that holds so many of them."""
    size = 1
    if len(grams) < width:
        return grams[:0]
    while 2 * size <= width:
        grams, size = np.minimum(grams[:-size], grams[size:]), 2 * size
    rest = width - size
    return np.minimum(grams[: len(grams) - rest], grams[rest:]) if rest else grams


def changes(values: np.ndarray) -> np.ndarray:
    """``values`` without those equal to the one before."""
    return values[np.append(values[:1] == values[:1], values[1:] != values[:-1])]


def together(batches, size: int = 4 << 20):
    """The same rows in batches of about ``size`` bytes: a batch costs the same to send whatever it holds."""
    held, total = [], 0
    for batch in batches:
        held.append(batch)
        total += batch.nbytes
        if total >= size:
            yield pa.concat_batches(held)
            held, total = [], 0
    if held:
        yield pa.concat_batches(held)


def shared_anchors(docs: DataFrame, grams, width: int) -> DataFrame:
    """``doc_id`` and ``anchors``: the anchors of each document that another document also has.

    ``docs`` has ``doc_id`` and ``text``; ``grams`` turns a text into the hashes of its grams, and a
    window holds ``width`` of them.
    """

    def run(batches):
        pieces.forget_worker_memory()
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                found = [np.unique(changes(least_of(grams(text or ""), width))) for text in part.column(1).to_pylist()]
                ids = part.column(0).take(pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found])))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), ids], names=["anchor", "doc_id"])

    def shared(batches):
        """Rows whose anchor has rows of several documents, from rows in the order of anchors."""
        last, known = None, False  # a row of the last anchor, and whether several documents have it
        for batch in batches:
            if not len(batch):
                continue
            anchor, doc_id = (batch.column(i).to_numpy() for i in range(2))
            if last:
                anchor, doc_id = np.append(last[0], anchor), np.append(last[1], doc_id)
            starts = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
            several = np.minimum.reduceat(doc_id, starts) != np.maximum.reduceat(doc_id, starts)
            several[0] |= known
            told = np.repeat(several, np.diff(starts, append=len(anchor)))
            told[0] &= not known  # that row was given with the batch before
            yield pa.RecordBatch.from_arrays([pa.array(anchor[told]), pa.array(doc_id[told])], names=["anchor", "doc_id"])
            last, known = (anchor[-1], doc_id[-1]), bool(several[-1])

    ids = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    ordered = ids.mapInArrow(run, "anchor long, doc_id long").repartition("anchor").sortWithinPartitions("anchor")
    common = ordered.mapInArrow(shared, "anchor long, doc_id long")
    return keep(common.groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors")), "shared_anchors")


def stretches(docs: DataFrame, common: DataFrame, cutter, longest: int) -> DataFrame:
    """``anchor``, ``key`` (digest of the content), ``doc_id``, ``start`` and ``windows`` (how many) of every
    stretch whose anchor is in ``common``, the result of ``shared_anchors``.

    ``cutter`` turns a text into two functions: one gives its windows' anchors, the other the content from
    one window to before another. A stretch has ``longest`` windows at most.
    """

    def run(batches):
        from xxhash import xxh3_128_digest

        for batch in batches:
            for at in range(len(batch)):  # one text at a time is held as a string
                doc_id, text, shared = batch.column(0)[at].as_py(), batch.column(1)[at].as_py(), batch.column(2)[at]
                anchors, content = cutter(text)
                mine = anchors()
                first = np.flatnonzero(np.append(True, mine[1:] != mine[:-1]))
                parts = -(np.diff(first, append=len(mine)) // -longest)
                part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
                first = np.repeat(first, parts) + part * longest
                last = np.append(first[1:], len(mine))
                known = np.sort(shared.values.to_numpy().view(np.uint64))
                wanted = known[np.minimum(np.searchsorted(known, mine[first]), len(known) - 1)] == mine[first]
                first, last = first[wanted], last[wanted]
                yield pa.RecordBatch.from_arrays([
                    pa.array(mine[first].view(np.int64)), pa.array([xxh3_128_digest(content(a, b)) for a, b in zip(first.tolist(), last.tolist())], pa.binary()),
                    pa.array(np.full(len(first), doc_id)), pa.array(first), pa.array(last - first),
                ], names=["anchor", "key", "doc_id", "start", "windows"])

    held = docs.join(common, "doc_id").select("doc_id", "text", "anchors")
    return held.mapInArrow(lambda batches: together(run(batches)), "anchor long, key binary, doc_id long, start long, windows long")


def different(found: DataFrame) -> DataFrame:
    """One row per content: ``anchor``, ``key``, ``windows``, ``first`` (the smallest ``doc_id``), ``start`` (its
    first place there), ``last`` (the largest ``doc_id``) and ``alone``, whether no other content has the anchor."""
    each = keep(found.groupBy("anchor", "key").agg(F.min(F.struct("doc_id", "start", "windows")).alias("_source"), F.max("doc_id").alias("last")), "stretch_contents")
    alone = each.groupBy("anchor").agg((F.count("*") == 1).alias("alone"))
    made = keep(each.join(alone, "anchor").select(
        "anchor", "key", "_source.windows", F.col("_source.doc_id").alias("first"), "_source.start", "last", "alone"), "stretches")
    free(each)
    return made


def contents(docs: DataFrame, chosen: DataFrame, cutter) -> DataFrame:
    """The rows of ``different`` with ``segment``, the content read again at its source. A row comes
    several times if its source has several rows with the same text."""

    def run(batches):
        from xxhash import xxh3_128_digest

        for batch in batches:
            for at in range(len(batch)):
                rows = batch.column(1)[at].values
                _, content = cutter(batch.column(0)[at].as_py())
                start, windows = (rows.field(name).to_pylist() for name in ("start", "windows"))
                made = [content(a, a + n) for a, n in zip(start, windows)]
                # an id may have several rows with other texts
                same = [xxh3_128_digest(one) == key for one, key in zip(made, rows.field("key").to_pylist())]
                table = pa.RecordBatch.from_arrays([*rows.flatten(), pa.array(made, pa.binary())], names=names)
                yield table.filter(pa.array(same))

    names = [*chosen.columns, "segment"]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in chosen.schema.fields) + ", segment binary"
    by_doc = chosen.withColumn("doc_id", F.col("first")).groupBy("doc_id").agg(F.collect_list(F.struct(*chosen.columns)).alias("_rows"))
    return docs.join(by_doc, "doc_id").select("text", "_rows").mapInArrow(lambda batches: together(run(batches)), schema)
