"""Token counts under a unigram model, without writing tokens out.

The model gives every piece of a vocabulary the logarithm of its share among all tokens of the corpus.
The most probable way to cut a pre-token into pieces is found by dynamic programming from its
start. Distinct pre-tokens are taken in sorted order, which walks their trie: scores of a prefix
that many share are computed once, and each pre-token's count is kept at its end.
"""

from __future__ import annotations

import math
import os
import re
import sys
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmood.llm import pieces
from trendmood.llm.store import mapped, read
from trendmood.session import ship_with_functions

ship_with_functions(sys.modules[__name__])
ship_with_functions(pieces)

SPACE = "▁"  # how vocabularies write a blank
_PRE_TOKEN = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def fit_scores(docs: DataFrame, model_path: str, text: str = "text") -> dict[str, float]:
    """Piece to log-probability, measured on every text of ``docs``.

    ``model_path`` is a sentencepiece model file. Its own tokeniser cuts the texts, and each piece's
    occurrences are counted, plus one, so that pieces the texts lack stay possible. Control and byte
    pieces are left out. Without texts all pieces are equally likely.
    """
    from sentencepiece import SentencePieceProcessor

    with open(model_path, "rb") as file:
        stored = file.read()
    model = docs.sparkSession.sparkContext.broadcast(stored)

    def run(batches):
        pieces.forget_worker_memory()
        tokeniser = SentencePieceProcessor(model_proto=model.value)
        blank = [tokeniser.piece_to_id(SPACE)]

        def encode(pre_tokens: list[str]) -> list[bytes]:
            # the tokeniser puts the first blank back itself, but not before an empty text
            plain = [token[1:].replace(SPACE, " ") for token in pre_tokens]
            return [array("I", ids or blank).tobytes() for ids in tokeniser.encode(plain, num_threads=1)]

        ids_of = pieces.PieceCache(encode, split)
        counts = np.zeros(tokeniser.vocab_size(), np.int64)
        for batch in batches:
            for at in range(0, len(batch), 2000):
                texts = [value or "" for value in batch.column(0).slice(at, 2000).to_pylist()]
                counts += np.bincount(np.frombuffer(b"".join(ids_of(texts)), np.uintc), minlength=len(counts))
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"id": found, "n": counts[found]})

    counted = docs.select(text).mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    found = {row.id: row.n for row in counted.collect()}  # one row a piece at most
    known = SentencePieceProcessor(model_proto=stored)
    plain = [i for i in range(known.vocab_size()) if not (known.is_control(i) or known.is_byte(i) or known.is_unknown(i))]
    total = sum(found.get(i, 0) + 1 for i in plain)
    return {known.id_to_piece(i): math.log((found.get(i, 0) + 1) / total) for i in plain}


class TrieCounter:
    """Tokens of each pre-token on its best-scoring path; of equal scores, the fewest tokens.

    A character that no piece covers costs ``unknown`` and counts one token per UTF-8 byte.
    """

    def __init__(self, scores: dict[str, float]):
        if any(SPACE in piece.lstrip(SPACE) for piece in scores):
            raise ValueError("a piece holds a blank after other characters")
        self.scores = scores
        self.tails = {piece[i:] for piece in scores for i in range(len(piece))}
        self.unknown = min(scores.values(), default=0.0) - 10

    def counts(self, pre_tokens: list[str]) -> list[int]:
        scores, tails, unknown = self.scores, self.tails, self.unknown
        found: dict[str, int] = {}
        path = [(0.0, 0)]  # for each prefix of the last pre-token: score, minus its tokens
        last = ""
        for token in sorted(pre_tokens):
            shared, most = 0, min(len(last), len(token))
            while shared < most and last[shared] == token[shared]:
                shared += 1
            del path[shared + 1 :]
            for end in range(shared + 1, len(token) + 1):
                score, tokens = path[end - 1]
                best = (score + unknown, tokens - len(token[end - 1].encode()))
                start = end - 1
                while start >= 0 and (piece := token[start:end]) in tails:
                    if piece in scores:
                        score, tokens = path[start]
                        best = max(best, (score + scores[piece], tokens - 1))
                    start -= 1
                path.append(best)
            found[token] = -path[-1][1]
            last = token
        return [found[token] for token in pre_tokens]


def split(text: str) -> list[str]:
    """Pre-tokens of a text: a blank goes before it, and every run of blanks starts a new one."""
    return _PRE_TOKEN.findall((" " + text).replace(" ", SPACE)) if text else []


def count_tokens(docs: DataFrame, scores: dict[str, float], text: str = "text", out: str = "n_tokens") -> DataFrame:
    """``docs`` with a long column ``out``: how many tokens ``text`` has under the model ``scores``, as
    ``fit_scores`` gives it. Null and empty texts have none. An existing column of that name is replaced."""
    model, name = docs.sparkSession.sparkContext.broadcast(scores), f"unigram_counts {hash(frozenset(scores.items()))}"

    def make():
        count = pieces.worker_memory(name, lambda: pieces.PieceCache(TrieCounter(model.value).counts, split, sum))
        return lambda texts: count([text or "" for text in texts])

    return mapped(docs, text, out, "long", make)


def document_token_counts(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How many tokens each document has, ``doc_id`` and ``n_tokens``, under a unigram model of all documents.

    ``tokenizers`` is the folder of vocabulary files, by default the one TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, fit_scores(docs, path)).drop("text")
