"""Toxicity scores from a weighted lexicon, matched in one pass over the text.

``learn`` finds words and word beginnings that mark labelled toxic texts, and two-word phrases in
which such a word is harmless. ``score`` folds look-alike letters and digits to plain letters,
matches the lexicon with an Aho-Corasick automaton, leaves out hits inside a harmless phrase, and
turns the weight found and its share of the text into a score from 0 to 1.
"""

from __future__ import annotations

import math
import sys
from bisect import bisect_right
from collections import Counter
from dataclasses import dataclass, field
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmood.llm import pieces
from trendmood.llm.store import keep, mapped, read
from trendmood.session import ship_with_functions

ship_with_functions(sys.modules[__name__])
ship_with_functions(pieces)

#: At most so many labelled texts are learnt from, the same ones on every run.
SAMPLE_ROWS = 20_000
SHORTEST, LONGEST = 3, 12  # letters of a word beginning

# Characters read as another: digits and signs used as letters, and letters of other alphabets
# that look like Latin ones.
_SAME = dict(zip("013457@$", "oieastas")) | dict(zip("авекмнорстухіѕјԁ", "abekmhopctyxisjd")) | dict(zip("αβεικνορτυχ", "abeiknoptux"))
FOLD = {i: " " for i in range(128) if not chr(i).isalnum()} | {ord(a): b for a, b in _SAME.items()} | {i: " " for i in (0xA0, 0xAB, 0xBB, 0x2013, 0x2014, 0x2018, 0x2019, 0x201C, 0x201D, 0x2026)}


def fold(text: str) -> str:
    """Folded words with one blank before, between and after them."""
    return f" {' '.join(text.lower().translate(FOLD).split())} "


@dataclass
class Lexicon:
    """``weights``: `` word `` or `` beginning`` to its weight. ``harmless``: `` two words ``.
    ``model``: intercept and weights of the two measures in a logistic score."""

    weights: dict[str, float]
    harmless: list[str] = field(default_factory=list)
    model: tuple[float, float, float] = (-3.0, 1.0, 0.0)

    def matcher(self):
        """The function that gives the hits of a folded text: (start, end, entry) each."""
        import ahocorasick

        if not self.weights:
            return lambda folded: []
        automaton = ahocorasick.Automaton()
        for entry in [*self.weights, *self.harmless]:
            automaton.add_word(entry, entry)
        automaton.make_automaton()
        weights = self.weights

        def hits(folded: str) -> list[tuple[int, int, str]]:
            found = [(end - len(entry) + 1, end, entry) for end, entry in automaton.iter(folded)]
            spared = sorted((start, end) for start, end, entry in found if entry not in weights)
            found = [hit for hit in found if hit[2] in weights]
            if spared:
                starts, furthest = [start for start, _ in spared], list(accumulate((end for _, end in spared), max))
                inside = lambda hit: (before := bisect_right(starts, hit[0])) and hit[1] <= furthest[before - 1]
                found = [hit for hit in found if not inside(hit)]
            return found

        return hits

    def measures(self):
        """The function from a text to the log of the weight found, and of it per 1,000 words."""
        hits, weights = self.matcher(), self.weights

        def measure(text: str | None) -> tuple[float, float]:
            folded = fold(text or "")
            weight = sum(weights[entry] for _, _, entry in hits(folded))
            return math.log1p(weight), math.log1p(1000 * weight / max(folded.count(" ") - 1, 1))

        return measure


def _evidence(toxic: Column, clean: Column, n_toxic: int, n_clean: int, for_toxic: bool) -> Column:
    """Log-likelihood ratio of a term's label counts against the labels' overall share."""
    share = n_toxic / (n_toxic + n_clean)
    total = toxic + clean
    part = lambda n, p: F.when(n > 0, n * F.log(n / total / F.lit(p))).otherwise(0.0)
    leans = toxic / total > F.lit(share)
    return F.when(leans if for_toxic else ~leans, part(toxic, share) + part(clean, 1 - share)).otherwise(0.0)


def _term_counts(texts: DataFrame, terms) -> DataFrame:
    """``term``, ``toxic``, ``clean``: how many texts of each label hold the term. ``terms`` makes
    the function from a text to its set of terms; each task adds up its own texts first."""

    def run(batches):
        pieces.forget_worker_memory()
        of = terms()
        for batch in batches:
            counts = Counter(), Counter()
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts[label].update(of(text or ""))
            names = list(counts[0] | counts[1])
            yield pa.RecordBatch.from_pydict({"term": pa.array(names, pa.string()), "toxic": pa.array([counts[1][n] for n in names], pa.int64()), "clean": pa.array([counts[0][n] for n in names], pa.int64())})

    return texts.select("text", "toxic").mapInArrow(run, "term string, toxic long, clean long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _beginnings(text: str) -> set[str]:
    """Each word of a text and its beginnings, marked as the lexicon writes them."""
    words = set(fold(text).split())
    return {f" {word} " for word in words} | {f" {word[:n]}" for word in words for n in range(SHORTEST, min(len(word), LONGEST) + 1)}


def _fit(rows: list[tuple[float, float, int]], rounds: int = 30) -> tuple[float, float, float]:
    """Logistic regression of the label on the two measures, by Newton's method with a small
    penalty, so that perfectly parted labels give finite weights."""
    data = np.array(rows, float).reshape(-1, 3)
    x, y = np.column_stack([np.ones(len(data)), data[:, :2]]), data[:, 2]
    weights, penalty = np.zeros(3), np.diag([1e-6, 0.02, 0.02])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (y - p) - penalty @ weights)
        weights += np.clip(step, -5, 5)
    return tuple(weights.tolist())


def learn(texts: DataFrame) -> Lexicon:
    """Learn a lexicon from ``text`` and ``toxic`` (0 or 1) of a bounded table.

    The lexicon comes from four fifths of the texts and the final score from the others, so that
    the score knows how the lexicon does on texts it has not seen. A term needs more evidence than
    the number of terms would bring by chance. Without labels of both kinds the lexicon is empty.
    """
    parts = texts.where(F.col("toxic").isin(0, 1)).withColumn("_fits", F.pmod(F.xxhash64("text"), F.lit(5)) == 0)
    for_terms, for_score = parts.where(~F.col("_fits")), parts.where("_fits")
    n = {r[0]: r[1] for r in for_terms.groupBy("toxic").count().collect()}
    n_toxic, n_clean = n.get(1, 0), n.get(0, 0)
    if not n_toxic or not n_clean:
        return Lexicon({})

    def chosen(counts: DataFrame, for_toxic: bool) -> list:
        least = math.log(max(counts.count(), 1)) + 1
        scored = counts.withColumn("evidence", _evidence(F.col("toxic"), F.col("clean"), n_toxic, n_clean, for_toxic))
        return scored.where(F.col("evidence") > least).orderBy(F.desc("evidence"), "term").collect()

    counts = keep(_term_counts(for_terms, lambda: _beginnings).where(F.col("toxic") + F.col("clean") >= 3), "toxic_terms")
    odds = lambda r: math.log((r.toxic + 0.5) / (n_toxic + 1)) - math.log((r.clean + 0.5) / (n_clean + 1))
    found = {r.term: r for r in chosen(counts, True) if odds(r) > 3}
    begins = lambda term: (term[:end] for end in range(SHORTEST + 1, len(term)) if term[:end] in found)
    # A beginning that nearly always continues the same way is written in full.
    fuller = {short for term, r in found.items() for short in begins(term) if r.toxic >= 0.95 * found[short].toxic}
    weights: dict[str, float] = {}
    for term in sorted(found.keys() - fuller, key=lambda term: (len(term), term)):
        if not any(short in weights for short in begins(term)):  # else its beginning says it
            weights[term] = odds(found[term])

    lexicon = Lexicon(weights)

    def phrases():
        hits = lexicon.matcher()

        def around(text: str) -> set[str]:
            folded, found = fold(text), set()
            for start, _, _ in hits(folded):
                end = folded.index(" ", start + 1)
                if start:
                    found.add(folded[folded.rindex(" ", 0, start) : end + 1])
                if end + 1 < len(folded):
                    found.add(folded[start : folded.index(" ", end + 1) + 1])
            return found

        return around

    lexicon.harmless = [r.term for r in chosen(_term_counts(for_terms, phrases), False)]

    def run(batches):
        measure = lexicon.measures()
        for batch in batches:
            made = [measure(text) for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_pydict({"a": [m[0] for m in made], "b": [m[1] for m in made], "toxic": batch.column(1)})

    measured = for_score.select("text", F.col("toxic").cast("int")).mapInArrow(run, "a double, b double, toxic int").collect()
    if len({r.toxic for r in measured}) == 2:
        lexicon.model = _fit([tuple(r) for r in measured])
    return lexicon


def score(docs: DataFrame, lexicon: Lexicon, text: str = "text", out: str = "score") -> DataFrame:
    """``docs`` with a double column ``out`` from 0 to 1; a null text counts as empty."""
    base, total, share = lexicon.model

    def make():
        pieces.forget_worker_memory()
        measure = lexicon.measures()

        def one(value):
            a, b = measure(value)
            return 1 / (1 + math.exp(-max(-30.0, min(30.0, base + total * a + share * b))))

        return lambda texts: [one(value) for value in texts]

    return mapped(docs, text, out, "double", make)


def sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """``text`` and ``toxic`` of up to ``rows`` labelled documents outside the held-out fifth; equal
    texts count once, as toxic if one of them is marked so."""
    named = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
    picked = named.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return keep(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").groupBy("text").agg(F.max(F.col("toxic").cast("int")).alias("toxic")), "toxic_sample")


def held_out(key: Column) -> Column:
    """The fifth of the documents whose labels are never learnt from."""
    return F.coalesce(F.crc32(key.cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, with a lexicon learnt from the labelled ones."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    lexicon = learn(sample(docs, read(spark, base_dir, "labels")))
    return score(docs, lexicon).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
