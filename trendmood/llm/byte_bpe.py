"""Byte-level BPE encoding and decoding with a bitmap queue over merge ranks.

``encode`` and ``decode`` work on a DataFrame of texts. A text is split by the vocabulary's split
pattern; within each match, adjacent parts merge in order of rank, leftmost first. Candidates wait
in one bucket per rank, and a three-level bitmap tells the lowest rank that has any, so a merge
costs the same whether the match has ten bytes or a million. New matches of a whole batch of texts
go through one queue together, and all merges of a rank are done at once.
"""

from __future__ import annotations

import base64
import os
import re
import sys

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmood.llm import pieces
from trendmood.llm.store import mapped, read
from trendmood.session import ship_with_functions

ship_with_functions(sys.modules[__name__])
ship_with_functions(pieces)

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Most pieces are one word of these letters and so one match; this saves them the slower pattern.
_WORD = re.compile("[ ]?[A-Za-zÀ-ÖØ-öø-ž]+").fullmatch


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file with one base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class RankQueue:
    """Positions waiting per rank; the lowest rank is found by the first set bit of each level.

    Ranks lie below 2**18. A bit stays set while its bucket holds positions, so finding the next
    rank takes three steps however many positions wait.
    """

    def __init__(self):
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.top = 0
        self.middle = [0] * 64
        self.low = [0] * 4096

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket of its rank."""
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(np.diff(ranks, prepend=-1))
        ends = [*starts[1:].tolist(), len(ranks)]
        for rank, start, end in zip(ranks[starts].tolist(), starts.tolist(), ends):
            if rank in self.buckets:
                self.buckets[rank].append(positions[start:end])
            else:
                self.buckets[rank] = [positions[start:end]]
                self.low[rank >> 6] |= 1 << (rank & 63)
                self.middle[rank >> 12] |= 1 << (rank >> 6 & 63)
                self.top |= 1 << (rank >> 12)

    def pop(self) -> tuple[int, np.ndarray] | None:
        """The lowest rank with all its positions, ascending."""
        if not self.top:
            return None
        a = (self.top & -self.top).bit_length() - 1
        word = self.middle[a]
        b = a << 6 | (word & -word).bit_length() - 1
        word = self.low[b]
        rank = b << 6 | (word & -word).bit_length() - 1
        self.low[b] &= ~(1 << (rank & 63))
        if not self.low[b]:
            self.middle[a] &= ~(1 << (b & 63))
            if not self.middle[a]:
                self.top &= ~(1 << a)
        bucket = self.buckets.pop(rank)
        positions = np.sort(np.concatenate(bucket))
        return rank, positions[np.diff(positions, prepend=-1) > 0]


class BytePairCoder:
    """Encodes texts to ids and ids back to bytes by merge ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        if max(ranks.values()) >= 1 << 18:
            raise ValueError("ranks must lie below 262,144")
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.matches = regex.compile(SPLIT_PATTERN).findall
        self.cached = pieces.PieceCache(self._encode_pieces)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)])
        # Every way to put a token together from two others: key of the pair -> rank of the token.
        pairs = [
            (ranks[token[:i]] << 18 | ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        self.pair_keys, self.pair_ranks = np.array([*sorted(pairs), (1 << 62, -1)], np.int64).T.copy()

    def pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair of ids makes; -1 where it makes none."""
        key = left << 18 | right
        found = np.searchsorted(self.pair_keys, key)
        return np.where(self.pair_keys[found] == key, self.pair_ranks[found], -1)

    def encode_matches(self, matches: list[bytes]) -> list[bytes]:
        """Ids of each match of the split pattern; all matches share one rank queue.

        Parts form a linked list over the joined bytes. An entry of the queue is stale, and is
        skipped, when the pair that starts at its position has another rank by now.
        """
        lengths = np.fromiter(map(len, matches), np.int64, len(matches))
        size = int(lengths.sum())
        owner = np.append(np.repeat(np.arange(len(matches)), lengths), -1)
        ids = np.append(self.byte_ids[np.frombuffer(b"".join(matches), np.uint8)], 0)
        after, before = np.arange(1, size + 2), np.arange(-1, size)
        alive, waiting = np.ones(size, bool), np.full(size + 1, -1)
        queue = RankQueue()

        def offer(left: np.ndarray) -> None:
            right = after[left]
            ranks = np.where(owner[left] == owner[right], self.pair_rank(ids[left], ids[right]), -1)
            waiting[left] = ranks
            fits = ranks >= 0
            if fits.any():
                queue.push(ranks[fits], left[fits])

        if not size:
            return []
        offer(np.arange(size))
        while (popped := queue.pop()) is not None:
            rank, left = popped
            left = left[waiting[left] == rank]
            if len(left) > 1:
                later = np.append(False, owner[left[1:]] == owner[left[:-1]])
                if later.any():
                    right, previous = ids[after[after[left]]], ids[before[left]]
                    opened = self.pair_rank(np.append(previous, [rank] * (len(left) + 1)), np.append([rank] * (len(left) + 1), right))
                    if ((0 <= opened) & (opened < rank)).any():
                        # A merge may open a pair of lower rank: one merge in a match at a time.
                        queue.push(np.full(later.sum(), rank), left[later])
                    else:
                        # Of overlapping pairs the leftmost merges: every second one in a chain.
                        chained = np.append(False, after[left[:-1]] == left[1:])
                        place = np.arange(len(left))
                        later = (place - np.maximum.accumulate(np.where(chained, 0, place))) % 2 == 1
                    left = left[~later]
            if not len(left):
                continue
            gone = after[left]
            ids[left], alive[gone], waiting[gone] = rank, False, -1
            after[left] = after[gone]
            before[after[left]] = left
            previous = before[left]
            offer(np.concatenate([left, previous[previous >= 0]]))
        kept = np.flatnonzero(alive)
        raw = ids[kept].astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(owner[kept], minlength=len(matches)))).tolist()
        return [raw[start:end] for start, end in zip([0, *ends], ends)]

    def _encode_pieces(self, new: list[str]):
        parts = [[piece] if _WORD(piece) else self.matches(piece) for piece in new]
        matches = {match: match.encode() for part in parts for match in part}
        ids = {match: self.ranks.get(raw) for match, raw in matches.items()}
        longer = [match for match, rank in ids.items() if rank is None]
        ids = {match: rank.to_bytes(4, "little") for match, rank in ids.items() if rank is not None}
        ids.update(zip(longer, self.encode_matches([matches[m] for m in longer])))
        return [b"".join(map(ids.__getitem__, part)) for part in parts]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        return self.cached(texts)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _coder(spark: SparkSession, ranks_path: str):
    """A function that builds the coder once per Python worker; the ranks are broadcast."""
    ranks = spark.sparkContext.broadcast(load_ranks(ranks_path))
    return lambda: pieces.worker_memory(f"byte_bpe {ranks_path}", lambda: BytePairCoder(ranks.value))


def encode(docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with a binary column ``ids``: the tokens of ``text`` as little-endian unsigned
    32-bit integers. A null text counts as empty; both give no ids. An existing column of that
    name is replaced."""
    coder = _coder(docs.sparkSession, ranks_path)
    return mapped(docs, text, ids, "binary", lambda: lambda texts: coder().encode([text or "" for text in texts]))


def decode(docs: DataFrame, ranks_path: str, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """``docs`` with a binary column ``out``: the bytes that ``ids`` stand for; null gives none."""
    coder = _coder(docs.sparkSession, ranks_path)
    return mapped(docs, ids, out, "binary", lambda: lambda rows: [coder().decode(row or b"") for row in rows])


def roundtrip(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """``encode`` and ``decode`` in one pass: ``docs`` with both ``ids`` and ``decoded``."""
    coder = _coder(docs.sparkSession, ranks_path)

    def both(texts):
        return [{"ids": ids, "decoded": coder().decode(ids)} for ids in coder().encode([text or "" for text in texts])]

    made = mapped(docs, text, "_made", "struct<ids: binary, decoded: binary>", lambda: both)
    return made.select(*(c for c in docs.columns if c not in ("ids", "decoded")), "_made.*")


def document_tokens(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document and decode it again: token count and digests of ids and bytes.

    ``tokenizers`` is the folder of vocabulary files, by default the one TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    return roundtrip(docs, path).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
