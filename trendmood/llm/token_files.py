"""Token-id shards compressed by a grammar, readable at any position.

``write`` tokenises texts and stores their ids in key order. Each shard is compressed on its own by
Re-Pair: pairs of neighbouring symbols that occur often become new symbols, again and again. The
file keeps the pair behind every new symbol and how many ids it stands for, so any range of ids is
decoded without the rest. ``read`` returns the rows of all shards.

File layout (little-endian): the magic ``TMRP``, a 32-bit length and that many bytes of JSON naming
each array's type and size, then the arrays one after another:

* ``keys``, ``has_key``: the key of each text, and 0 where it has none
* ``ends``: position after the last id of each text within the shard
* ``rules``: two symbols for each new symbol; symbols below ``vocabulary`` are ids
* ``lengths``: how many ids each new symbol stands for
* ``symbols``: the compressed sequence

``rules`` and ``symbols`` have the low 16 bits of each symbol. Its further bits, if any symbol has some,
are in ``rules_high`` and ``symbols_high``: a plane of packed bits for each, from the lowest.
"""

from __future__ import annotations

import json
import os
import sys
import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendmood.llm import pieces
from trendmood.llm.store import keep, partitions, read as read_table
from trendmood.session import run_dir, ship_with_functions

ship_with_functions(sys.modules[__name__])
ship_with_functions(pieces)

MAGIC = b"TMRP"
SHARD_IDS = 4_000_000  # ids after which a shard ends
LEAST_COUNT = 8  # a pair seen less often gets no symbol
END = np.array([0], "<u4").tobytes()  # the id that closes every text
_SPACE = frozenset(" \n\r\t")  # what a piece begins with


# ---------------------------------------------------------------- grammar

def compress(ids: np.ndarray, vocabulary: int, least: int = LEAST_COUNT) -> tuple[np.ndarray, np.ndarray]:
    """Rules (two symbols each) and the compressed sequence of ``ids``.

    Every pass counts all neighbouring pairs and replaces those at least an eighth as frequent as
    the most frequent one, from left to right, until no pair occurs ``least`` times.
    """
    sequence, rules, following = ids.astype(np.uint32), [], vocabulary
    recent = 0  # pairs of symbols that are all below this one are rare
    while len(sequence) > 1:
        bits, pair = (16, np.uint32) if following <= 1 << 16 else (32, np.uint64)  # short keys sort faster
        keys, where = sequence[:-1], None
        if recent:
            new = sequence >= recent
            where = np.flatnonzero(new[:-1] | new[1:])
            keys = sequence[where]
        keys = keys.astype(pair) << pair(bits) | sequence[1:][slice(None) if where is None else where]
        ordered = np.sort(keys)
        starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)])
        counts = np.diff(starts, append=len(ordered))
        most = counts.max(initial=0)
        enough = counts >= max(least, most // 8)
        if not enough.any():
            break
        if most // 8 <= least:
            recent = following
        chosen = ordered[starts[enough]]
        # A table over a few bits of the pair tells the places, and which pair is there unless two share an entry.
        odd, shift = (0x9E3779B1, 12) if bits == 16 else (0x9E3779B97F4A7C15, 44)
        slots = keys * pair(odd) >> pair(shift)
        entries, table, number = chosen * pair(odd) >> pair(shift), np.zeros(1 << 20, bool), np.zeros(1 << 20, np.int32)
        table[entries], number[entries] = True, np.arange(len(chosen))
        places = np.flatnonzero(table[slots])
        here, found = keys[places], number[slots[places]]
        other = np.flatnonzero(chosen[found] != here)
        found[other] = np.minimum(np.searchsorted(chosen, here[other]), len(chosen) - 1)
        exact = np.ones(len(places), bool)
        exact[other] = chosen[found[other]] == here[other]
        places, found = places[exact], found[exact]
        if where is not None:
            places = where[places]
        # In a chain of overlapping pairs every second one is replaced.
        order = np.arange(len(places))
        chained = np.append(False, places[1:] == places[:-1] + 1)
        first = (order - np.maximum.accumulate(np.where(chained, 0, order))) % 2 == 0
        places, found = places[first], found[first]
        sequence[places] = following + found
        left = np.ones(len(sequence), bool)
        left[places + 1] = False
        sequence = sequence[left]
        rules.append(np.stack([chosen >> pair(bits), chosen & pair((1 << bits) - 1)], 1).astype(np.uint32))
        following += len(chosen)
    return np.concatenate(rules) if rules else np.zeros((0, 2), np.uint32), sequence


def narrow(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The low 16 bits of each symbol, and the planes of its further bits."""
    planes = [np.packbits(symbols >> np.uint32(b) & np.uint32(1)) for b in range(16, int(symbols.max(initial=0)).bit_length())]
    return symbols.astype("<u2"), np.concatenate([np.zeros(0, np.uint8), *planes])


def widen(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The symbols that ``narrow`` took apart."""
    symbols = low.astype(np.uint32)
    for b, plane in enumerate(high.reshape(-1, max(1, -(len(low) // -8)))):
        symbols |= np.unpackbits(plane, count=len(low)).astype(np.uint32) << np.uint32(16 + b)
    return symbols


def rule_lengths(rules: np.ndarray, vocabulary: int) -> np.ndarray:
    """How many ids each new symbol stands for."""
    lengths: list[int] = []
    for left, right in rules.tolist():
        lengths.append(sum(1 if s < vocabulary else lengths[s - vocabulary] for s in (left, right)))
    return np.array(lengths, np.int64)


class Shard:
    """A shard's arrays; ``ids(start, stop)`` decodes a range."""

    def __init__(self, data: bytes):
        if data[:4] != MAGIC:
            raise ValueError("not a token shard")
        size = int.from_bytes(data[4:8], "little")
        head, at = json.loads(data[8 : 8 + size]), 8 + size
        self.vocabulary = head["vocabulary"]
        for name, kind, count in head["arrays"]:
            setattr(self, name, np.frombuffer(data, kind, count, at))
            at += np.dtype(kind).itemsize * count
        none = np.zeros(0, np.uint8)  # shards written without planes have whole symbols
        self.symbols = widen(self.symbols, getattr(self, "symbols_high", none))
        self.rules = widen(self.rules, getattr(self, "rules_high", none)).reshape(-1, 2)
        self._sizes = np.concatenate([np.ones(self.vocabulary, np.int64), self.lengths.astype(np.int64)])
        self._until = np.cumsum(self._sizes[self.symbols])
        # What each symbol stands for, one after another. Every new symbol replaced several pairs, so this is
        # not much longer than the shard.
        whole = np.arange(self.vocabulary, dtype="<u4").tobytes()
        made: list[bytes] = []
        for pair in self.rules.tolist():
            made.append(b"".join([whole[4 * s : 4 * s + 4] if s < self.vocabulary else made[s - self.vocabulary] for s in pair]))
        self._expanded = np.frombuffer(b"".join([whole, *made]), "<u4")
        self._places = np.cumsum(self._sizes) - self._sizes

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from position ``start`` to before ``stop``; only the symbols there expand."""
        if stop <= start:
            return np.zeros(0, "<u4")
        first, last = np.searchsorted(self._until, [start, stop - 1], "right")
        part = self.symbols[first : last + 1]
        sizes, until = self._sizes[part], self._until[first : last + 1]
        begins = int(until[0] - sizes[0])
        places = np.repeat(self._places[part] - (until - sizes), sizes) + np.arange(begins, until[-1])
        return self._expanded[places[start - begins : stop - begins]]


def pack(keys: list[int | None], ends: list[int], ids: np.ndarray, vocabulary: int) -> bytes:
    """A shard's file content."""
    rules, symbols = compress(ids, vocabulary)
    lengths = rule_lengths(rules, vocabulary)
    (low_rules, high_rules), (low_symbols, high_symbols) = narrow(rules.ravel()), narrow(symbols)
    arrays = {
        "keys": np.array([k or 0 for k in keys], "<i8"),
        "has_key": np.array([k is not None for k in keys], "u1"),
        "ends": np.array(ends, "<i8"),
        "rules": low_rules,
        "rules_high": high_rules,
        "lengths": lengths.astype(np.min_scalar_type(lengths.max(initial=0))),
        "symbols": low_symbols,
        "symbols_high": high_symbols,
    }
    head = json.dumps({"vocabulary": vocabulary, "arrays": [[n, a.dtype.str, a.size] for n, a in arrays.items()]})
    return b"".join([MAGIC, len(head).to_bytes(4, "little"), head.encode(), *(a.tobytes() for a in arrays.values())])


# ---------------------------------------------------------------- jobs

def _tokenizer(content: str):
    """A piecewise encoder over a tokenizers-library vocabulary, and the number of its ids."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    size = tokenizer.get_vocab_size()
    bytes_of = np.array([len(tokenizer.id_to_token(i) or "") for i in range(size)])  # byte-level tokens have a character for each byte
    ids_of = lambda texts: [np.array(e.ids, "<u4") for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(new: list[str]):
        """The ids of each piece. Pieces that begin with white space are encoded as one text, which is then cut at their ends."""
        for at in range(0, len(new), 1000):
            group = new[at : at + 1000]
            joins = [piece[:1] in _SPACE and not piece[-1:].isspace() for piece in group]
            parts = [piece for piece, join in zip(group, joins) if join]
            (ids,) = ids_of(["".join(parts)])
            raw, until = ids.tobytes(), np.append(0, np.cumsum(bytes_of[ids]))
            ends = np.append(0, np.cumsum([len(piece.encode()) for piece in parts], dtype=np.int64))
            cuts = np.searchsorted(until, ends)
            if until[-1] != ends[-1] or (until[cuts] != ends).any():  # a tokenizer of another kind
                yield from (one.tobytes() for one in ids_of(group))
                continue
            cuts = (4 * cuts).tolist()
            joined = map(raw.__getitem__, map(slice, cuts, cuts[1:]))
            others = iter(ids_of([piece for piece, join in zip(group, joins) if not join]))
            yield from (next(joined) if join else next(others).tobytes() for join in joins)

    return pieces.PieceCache(encode), size


def write(texts: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text",
          shard_ids: int = SHARD_IDS) -> DataFrame:
    """Tokenise ``text`` and write the ids in ascending order of the long column ``key``.

    Returns one row per shard: ``path``, ``n_texts``, ``n_ids`` and ``start``, the number of ids
    in all shards before it. Each text ends with id 0. A null text counts as empty; rows without a
    key come first; rows with equal keys follow the order of their texts.

    The table is range-partitioned by key and every partition writes its own shards. A task that
    runs again writes new files, and only the files of the attempt that succeeded are listed.
    """
    spark = texts.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        content = spark.sparkContext.broadcast(file.read())
    folder = run_dir(spark, "token_files")

    def run(batches):
        encode, vocabulary = pieces.worker_memory(f"token_files {tokenizer_path}", lambda: _tokenizer(content.value))
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        part, shard = TaskContext.get().partitionId(), 0
        keys, ends, held, total = [], [], [], 0

        def flush():
            path = f"{part:06}-{shard:06}-{uuid.uuid4().hex}.tokens"
            ids = np.frombuffer(b"".join(held), "<u4")
            with files.open_output_stream(f"{root}/{path}") as out:
                out.write(pack(keys, ends, ids, vocabulary))
            return pa.RecordBatch.from_pydict(
                {"part": [part], "shard": [shard], "path": [f"{folder}/{path}"], "n_texts": [len(keys)], "n_ids": [total]},
                schema=pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("path", pa.string()), ("n_texts", pa.int64()), ("n_ids", pa.int64())]),
            )

        for batch in batches:
            for k, ids in zip(batch.column(0).to_pylist(), encode([t or "" for t in batch.column(1).to_pylist()])):
                held += [ids, END]
                total += len(ids) // 4 + 1
                keys.append(k)
                ends.append(total)
                if total >= shard_ids:
                    yield flush()
                    shard, keys, ends, held, total = shard + 1, [], [], [], 0
        if keys:
            yield flush()

    shards = keep(
        texts.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
        .repartitionByRange(partitions(spark), "key")
        .sortWithinPartitions("key", "text")
        .mapInArrow(run, "part int, shard int, path string, n_texts long, n_ids long"),
        "token_shards",
    )
    # One row per partition is put in order as a whole; shards only within their partition.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    before = shards.groupBy("part").agg(F.sum("n_ids").alias("ids")).select(
        "part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before")
    )
    start = F.col("before") + F.coalesce(F.sum("n_ids").over(within), F.lit(0))
    return shards.join(before, "part").select("path", "n_texts", "n_ids", start.alias("start"))


def read(shards: DataFrame) -> DataFrame:
    """One row per text of the shards: ``key``, ``start`` (ids of all texts before it) and ``ids``
    (binary, little-endian unsigned 32-bit integers)."""

    def run(batches):
        for batch in batches:
            for path, base in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                files, place = fs.FileSystem.from_uri(path)
                with files.open_input_stream(place) as file:
                    shard = Shard(file.read())
                keys = pa.array(shard.keys, mask=shard.has_key == 0)
                for at in range(0, len(keys), 1000):  # a bounded number of texts at a time
                    ends = shard.ends[at : at + 1000]
                    starts = np.append(shard.ends[at - 1] if at else 0, ends[:-1])
                    raw = memoryview(shard.ids(int(starts[0]), int(ends[-1])).tobytes())
                    ids = [bytes(raw[4 * (a - starts[0]) : 4 * (b - starts[0])]) for a, b in zip(starts, ends)]
                    yield pa.RecordBatch.from_arrays(
                        [keys[at : at + 1000], pa.array(base + starts), pa.array(ids, pa.binary())], names=["key", "start", "ids"]
                    )

    files = shards.select("path", "start")
    return files.repartition(4 * partitions(shards.sparkSession)).mapInArrow(run, "key long, start long, ids binary")


def document_token_files(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as token shards and read them back: place, size and checksum of each.

    ``tokenizers`` is the folder of vocabulary files, by default the one TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read(write(read_table(spark, base_dir, "documents"), path)).select(
        F.col("key").alias("doc_id"),
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
