"""Remove long byte strings that an earlier document already holds, by a run-length index.

Documents are compared in segments: stretches of windows with one anchor, cut into pieces where text
repeats itself for long. Equal segments are merged first. Where an anchor has several, they are indexed in small collections by the Burrows-Wheeler transform: where its
letters change from one run to the next, the common prefix of neighbouring suffixes is measured, and
streaming through the text gives the match length of every other position from those samples.
Windows in one unbroken chain of long matches are equal, and the earliest document among them is
the one that keeps the text.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendmood.llm.anchors import contents, different, least_of, mix, shared_anchors, stretches
from trendmood.llm.store import free, keep, partitions, read
from trendmood.session import ship_with_functions

ship_with_functions(sys.modules[__name__])

GRAM = 24  # bytes of an anchor; shorter strings are often shared by documents that have no window in common
INDEX_BYTES = 1 << 20  # text of an anchor's index; the windows of an anchor with more are grouped by Spark
SHARED_BYTES = 1 << 16  # text up to which anchors share an index: a small one fits in a processor's cache
#: Segments of an anchor up to which they share an index; the windows of more are grouped by Spark.
ANCHOR_SEGMENTS = 8_000
#: Windows of the longest segment. Most short periods divide it, so pieces of one periodic run are equal.
SEGMENT_WINDOWS = 840
_BITS = 21  # positions of an index fit in so many bits, so three numbers fit in 64


def grams(text: str) -> np.ndarray:
    """A hash of every run of 16 bytes, read as two 64-bit numbers."""
    raw = text.encode()
    if len(raw) < 16:
        return np.zeros(0, np.uint64)
    eight = np.ascontiguousarray(np.ndarray(len(raw) - 7, "<u8", raw, strides=(1,)))
    return mix(mix(eight[:-8]) + eight[8:])


def long_grams(text: str, size: int = GRAM) -> np.ndarray:
    """A hash of every run of ``size`` bytes (16 to 32), from those of the two runs of 16 bytes at its ends."""
    parts, apart = grams(text), size - 16
    return mix(mix(parts[: max(len(parts) - apart, 0)]) + parts[apart:])


def suffix_ranks(text: np.ndarray) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
    """The suffixes of ``text`` (values from 0 to 256) in order, and for 4, 8, 16 ... characters the
    rank of each position among all strings of that length."""
    size, mask = len(text), np.uint64((1 << _BITS) - 1)
    if size >= 1 << _BITS:
        raise ValueError("the text is too long for one index")
    at, shift = np.arange(size, dtype=np.uint64), np.uint64(_BITS)
    padded = np.append(text, [0, 0, 0]).astype(np.uint64)
    key = padded[:-3] << np.uint64(27) | padded[1:-2] << np.uint64(18) | padded[2:-1] << np.uint64(9) | padded[3:]
    length, levels = 4, []
    while True:
        ordered = np.sort(key << shift | at)
        order, key = (ordered & mask).astype(np.int64), ordered >> shift
        new = np.append(True, key[1:] != key[:-1])
        rank = np.empty(size, np.int64)
        rank[order] = np.cumsum(new)
        levels.append((length, rank))
        if new.all():
            return order, levels
        following = np.zeros(size, np.int64)
        following[: max(size - length, 0)] = rank[length:]
        key, length = rank.astype(np.uint64) << shift | following.astype(np.uint64), 2 * length


def match_lengths(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffix order, and for each position how many characters it has in common with the suffix
    just before it in that order."""
    order, levels = suffix_ranks(text)
    size = len(text)
    before = text[order - 1]  # the transform: the character before each suffix
    starts = np.flatnonzero(np.append(True, before[1:] != before[:-1]) | (order == 0) | (np.append(-1, order[:-1]) == 0))
    here, there = order[starts], order[starts - 1]
    common = np.zeros(len(starts), np.int64)
    for length, rank in reversed(levels):
        a, b = here + common, there + common
        inside = (a < size) & (b < size)
        same = inside & (rank[np.where(inside, a, 0)] == rank[np.where(inside, b, 0)])
        common += np.where(same, length, 0)
    for _ in range(3):
        a, b = here + common, there + common
        inside = (a < size) & (b < size)
        common += inside & (text[np.where(inside, a, 0)] == text[np.where(inside, b, 0)])
    common[starts == 0] = 0
    # Inside a run a position matches one character less than the position before it.
    reach = np.zeros(size, np.int64)
    reach[here] = here + common
    return order, np.maximum.accumulate(reach) - np.arange(size)


def earliest(text: np.ndarray, sizes: np.ndarray, owners: np.ndarray, window: int) -> np.ndarray:
    """For every window of each segment, the smallest owner of a segment that holds it too.

    ``text`` has the segments' bytes one after another; the result has their windows likewise.
    """
    ends = np.cumsum(sizes + 1)
    raw = np.zeros(ends[-1], np.int64)
    inside = np.ones(len(raw), bool)
    inside[ends - 1] = False
    raw[inside] = text.astype(np.int64) + 1
    order, match = match_lengths(raw)
    fits = np.arange(len(raw)) + window < np.repeat(ends, sizes + 1)
    least = np.where(fits, np.repeat(owners, sizes + 1), np.iinfo(np.int64).max)[order]
    chain = np.flatnonzero(match[order] < window)  # where windows differ from the ones before
    found = np.empty(len(raw), np.int64)
    found[order] = np.repeat(np.minimum.reduceat(least, chain), np.diff(chain, append=len(raw)))
    return found[fits]


def _cutter(window: int):
    gram = min(GRAM, window)

    def cutter(text: str):
        raw = text.encode()
        return lambda: least_of(long_grams(text, gram), window - gram + 1), lambda start, stop: raw[start : stop + window - 1]

    return cutter


def _index_size(rows: pa.RecordBatch) -> int:
    """Characters that the segments take in an index, each with an end mark."""
    return (pc.sum(pc.binary_length(rows.column("segment"))).as_py() or 0) + len(rows)


def _once(batches):
    """The rows, in the order of their keys, without those that have the key of the row before."""
    before = None
    for batch in batches:
        if len(batch):
            keys = batch.column("key")
            new = [keys[0].as_py() != before, *pc.not_equal(keys.slice(1), keys.slice(0, len(keys) - 1)).to_pylist()]
            before = keys[-1].as_py()
            yield batch if all(new) else batch.filter(pa.array(new))


def _indexed(segments: DataFrame, window: int, index_bytes: int) -> DataFrame:
    """``key`` and ``earliest``: for each window of a segment the smallest document that has it, or
    one value if they are all the same. Segments that no later document has are left out. No anchor
    may have more than ``index_bytes``; segments that come several times count once."""

    def results(rows: pa.Table) -> pa.RecordBatch:
        anchor, first, last = (rows.column(name).to_numpy() for name in ("anchor", "first", "last"))
        same = anchor[1:] == anchor[:-1]
        many = np.append(same, False) | np.append(False, same)  # a single segment needs no index
        values, sizes = first[~many], np.ones(int((~many).sum()), np.int64)
        keys = [rows.column("key").filter(pa.array(~many)).combine_chunks()]
        least = values
        if many.any():
            texts = rows.column("segment").filter(pa.array(many)).combine_chunks()
            offsets = np.frombuffer(texts.buffers()[1], np.int32)[: len(texts) + 1]
            lengths = np.diff(offsets).astype(np.int64)
            found = earliest(np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], lengths, first[many], window)
            windows = lengths - window + 1
            starts = np.cumsum(windows) - windows
            low, high = np.minimum.reduceat(found, starts), np.maximum.reduceat(found, starts)
            kept = np.where(low == high, 1, windows)
            within = np.arange(len(found)) - np.repeat(starts, windows)
            values, sizes, least = np.append(values, found[within < np.repeat(kept, windows)]), np.append(sizes, kept), np.append(least, low)
            keys.append(rows.column("key").filter(pa.array(many)).combine_chunks())
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values))
        useful = pa.array(least < np.append(last[~many], last[many]))
        return pa.RecordBatch.from_arrays([pa.concat_arrays(keys).filter(useful), lists.filter(useful)], names=["key", "earliest"])

    shared_bytes = min(index_bytes, SHARED_BYTES)

    def run(batches):
        held, size = [], 0
        for whole in _once(batches):
            for at in range(0, len(whole), 5000):
                held.append(whole.slice(at, 5000))
                size += _index_size(held[-1])
                if size > shared_bytes:  # index all but the last anchor, which may go on
                    rows = pa.Table.from_batches(held)
                    anchor = rows.column("anchor").to_numpy()
                    ends = np.flatnonzero(anchor[1:] != anchor[:-1]) + 1
                    total = np.append(0, np.cumsum(pc.binary_length(rows.column("segment")).to_numpy().astype(np.int64) + 1))
                    done = 0
                    while len(ends) and done < ends[-1]:  # as many anchors as fit, but one at least
                        fit = np.searchsorted(total[ends], total[done] + shared_bytes, "right") - 1
                        end = int(ends[max(fit, np.searchsorted(ends, done, "right"))])
                        yield results(rows.slice(done, end - done))
                        done = end
                    held, size = rows.slice(done).to_batches(), int(total[-1] - total[done])
        if held:
            yield results(pa.Table.from_batches(held))

    dealt = segments.select("anchor", "segment", "key", "first", "last").repartition(partitions(segments.sparkSession), "anchor")
    return dealt.sortWithinPartitions("anchor", "key").mapInArrow(run, "key binary, earliest array<long>")


def _grouped(distinct: DataFrame, window: int) -> DataFrame:
    """The same for anchors with very much text: every different window of a segment is a row with its
    places, grouped by its bytes."""

    def run(batches):
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                found = []
                for segment in batch.column(1).to_pylist():
                    places = {}
                    for start in range(len(segment) - window + 1):
                        places.setdefault(segment[start : start + window], []).append(start)
                    found.append(places)
                row = pa.array(np.repeat(np.arange(len(found)), [len(places) for places in found]))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(row), batch.column(2).take(row), pa.array([b for places in found for b in places], pa.binary()),
                    pa.array([p for places in found for p in places.values()], pa.list_(pa.int32())),
                ], names=["key", "first", "bytes", "places"])

    cut = distinct.select("key", "segment", "first").mapInArrow(run, "key binary, first long, bytes binary, places array<int>")
    least = cut.groupBy("bytes").agg(F.min("first").alias("least"))
    rows = cut.join(least, "bytes").groupBy("key").agg(F.collect_list(F.struct("places", "least")).alias("_all"))
    each = F.transform("_all", lambda one: F.transform(one.places, lambda at: F.struct(at.alias("at"), one.least.alias("least"))))
    return rows.select("key", F.sort_array(F.flatten(each)).least.alias("earliest"))


def _cuts(met: DataFrame, window: int) -> DataFrame:
    """``doc_id``, ``start`` and ``stop``: neighbouring windows of a segment that an earlier document has,
    as the bytes they cover. ``met`` has ``doc_id``, ``start``, ``windows`` and ``earliest``."""

    def run(batches):
        for whole in batches:
            for at in range(0, len(whole), 2000):
                batch = whole.slice(at, 2000)
                lists = batch.column(3)
                sizes = np.diff(lists.offsets.to_numpy())
                doc_id, start, windows = (np.repeat(batch.column(i).to_numpy(), sizes) for i in range(3))
                place = np.arange(len(start)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                cut = lists.flatten().to_numpy() < doc_id
                first = np.flatnonzero(cut & ((place == 0) | ~np.append(False, cut[:-1])))
                last = np.flatnonzero(cut & (np.append(place[1:] == 0, True) | ~np.append(cut[1:], False)))
                covered = np.where(np.repeat(sizes, sizes) == 1, windows, 1)  # one value stands for all windows
                yield pa.RecordBatch.from_arrays([
                    pa.array(doc_id[first]), pa.array((start + place)[first]), pa.array((start + place + covered)[last] + window - 1),
                ], names=["doc_id", "start", "stop"])

    return met.select("doc_id", "start", "windows", "earliest").mapInArrow(run, "doc_id long, start long, stop long")


def matches(docs: DataFrame, window: int = 50, anchor_segments: int = ANCHOR_SEGMENTS, index_bytes: int = INDEX_BYTES) -> DataFrame:
    """``doc_id``, ``start`` and ``stop`` (not included) of bytes in strings of ``window`` bytes that also
    start in a document with a smaller id; rows of one document may overlap. ``docs`` has a long
    ``doc_id`` and ``text``; rows without an id neither have matches nor are sources."""
    gram, cutter = min(GRAM, window), _cutter(window)
    common = shared_anchors(docs, lambda text: long_grams(text, gram), window - gram + 1)
    segments = keep(stretches(docs, common, cutter, SEGMENT_WINDOWS), "byte_segments")
    free(common)
    known = different(segments)
    alone = known.where("alone and first < last").select("key", F.array("first").alias("earliest"))
    several = known.where("not alone").drop("alone")
    sizes = several.groupBy("anchor").agg(F.count("*").alias("segments"), F.sum(F.col("windows") + window).alias("bytes"))
    crowded = sizes.where((F.col("segments") > anchor_segments) | (F.col("bytes") > index_bytes)).select("anchor")
    crowded = keep(crowded, "byte_crowded")
    if crowded.isEmpty():
        found = _indexed(contents(docs, several, cutter), window, index_bytes)
    else:
        found = _indexed(contents(docs, several.join(crowded, "anchor", "left_anti"), cutter), window, index_bytes)
        much = keep(contents(docs, several.join(crowded, "anchor"), cutter).dropDuplicates(["key"]), "byte_crowded_segments")
        found = found.unionByName(_grouped(much, window))
        crowded._kept_in += much._kept_in  # both are freed together
    found = keep(found.unionByName(alone), "byte_earliest")
    free(known, crowded)
    made = keep(_cuts(segments.select("key", "doc_id", "start", "windows").join(found, "key"), window), "byte_matches")
    free(segments, found)
    return made


def remove(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` (removed
    runs). A null text counts as empty."""
    rest = docs.drop("kept", "n_bytes", "n_removed", "n_spans")
    by_doc = found.groupBy("doc_id").agg(F.collect_list("start").alias("_starts"), F.collect_list("stop").alias("_stops"))
    rows = rest.join(by_doc, "doc_id", "left").select(*rest.columns, "_starts", "_stops")
    place = rest.columns.index("text")

    def one(text, starts, stops):
        raw = np.frombuffer(text or b"", np.uint8)
        if starts is None:
            return raw.tobytes(), len(raw), 0, 0
        size = len(raw) + 1
        gone = np.cumsum(np.bincount(starts, minlength=size) - np.bincount(stops, minlength=size))[:-1] > 0
        runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
        return raw[~gone].tobytes(), len(raw), int(gone.sum()), runs

    def run(batches):
        for whole in batches:
            for at in range(0, len(whole), 2000):
                batch = whole.slice(at, 2000)
                texts = batch.column(place).cast(pa.binary()).to_pylist()
                places = [[part.values.to_numpy() if part.is_valid else None for part in column] for column in batch.columns[-2:]]
                made = zip(*map(one, texts, *places))
                new = [pa.array(values, kind) for values, kind in zip(made, (pa.binary(), pa.int64(), pa.int64(), pa.int64()))]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *new], names=schema.names)

    schema = StructType([*rest.schema.fields, *StructType.fromDDL("kept binary, n_bytes long, n_removed long, n_spans long").fields])
    return rows.mapInArrow(run, schema)


def document_byte_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes of each document in 50-byte strings that earlier documents already hold."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    return remove(docs, matches(docs)).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
