"""Multinomial Naive Bayes sentiment model built from DataFrame aggregates.

For vocabulary V, N training documents (N_c in class c) and n(t, c) occurrences of term t in
class c, with additive smoothing alpha (1 by default):

    log_prior(c)  = ln(N_c / N)                                   (priors are not smoothed)
    log_prob(t,c) = ln((n(t,c) + alpha) / (S_c + alpha * |V|)),   S_c = sum_t n(t,c)
    log_odds(d)   = log_prior(1) - log_prior(0) + sum_t tf(d,t) * (log_prob(t,1) - log_prob(t,0))
    score(d)      = 1 / (1 + exp(-log_odds(d)))

Fitting is one pass over the training documents: every document contributes its terms plus
one null marker term, so a single ``groupBy(term)`` yields the term counts per class and, on the
marker row, the document counts per class. The counts are stored once and every model table is
derived from that copy. Scoring explodes each document's terms and joins
them to the per-term weight ``log_prob(t,1) - log_prob(t,0)``; adaptive execution broadcasts the
weight table when its measured size allows and shuffles otherwise, so the vocabulary has no cap.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmood.operators.segment import with_text_terms
from trendmood.session import materialize
from trendmood.sources.fs import complete_versions

COUNTS_SCHEMA = "term string, n0 long, n1 long, n_other long"
PRIORS_SCHEMA = "label int, n_docs long, n_tokens long, log_prior double"
SETTINGS_SCHEMA = (
    "profile string, smoothing string, alpha double, vocabulary_size long, n_docs long, segmentation string"
)

# Largest vocabulary whose weight table is broadcast to every task (about 100 MB at 50 bytes a
# term); a larger one is joined with a shuffle on the term.
BROADCAST_TERMS = 2_000_000


@dataclass
class SentimentModel:
    """A fitted model: class priors, per-class term probabilities and settings."""

    spark: SparkSession
    priors_rows: list[tuple[int, int, int, float]]
    terms: DataFrame  # term, label, n, log_prob
    weights: DataFrame  # term, weight
    settings: dict = field(default_factory=dict)
    lexicon: DataFrame | None = None  # word, for a model on dictionary words

    @property
    def priors(self) -> DataFrame:
        return self.spark.createDataFrame(self.priors_rows, PRIORS_SCHEMA)

    @property
    def bias(self) -> float:
        lp = {r[0]: r[3] for r in self.priors_rows}
        return lp[1] - lp[0]

    @property
    def profile(self) -> str:
        return self.settings.get("profile", "service")

    def with_terms(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``terms``, cleaned and split as the training texts were. Stop words need no removal:
        they are never in the vocabulary, and terms outside it are ignored."""
        return with_text_terms(df, text_col, self.profile, self.lexicon)

    def counts(self) -> DataFrame:
        """The counts the model was fitted from, as ``class_counts`` gives them."""
        n_docs = {row[0]: row[1] for row in self.priors_rows}
        docs = self.spark.createDataFrame([(None, n_docs[0], n_docs[1], 0)], COUNTS_SCHEMA)
        of_class = lambda label: F.sum(F.when(F.col("label") == label, F.col("n")).otherwise(0))
        terms = self.terms.groupBy("term").agg(of_class(0).alias("n0"), of_class(1).alias("n1"))
        return terms.withColumn("n_other", F.lit(0).cast("long")).unionByName(docs)

    def sized(self, weights: DataFrame) -> DataFrame:
        """Mark a weight table over this vocabulary for broadcast when its size at fit time is within
        ``BROADCAST_TERMS``."""
        size = int(self.settings.get("vocabulary_size", BROADCAST_TERMS + 1))
        return F.broadcast(weights) if size <= BROADCAST_TERMS else weights

    def score(self, df: DataFrame, terms_col: str = "terms", keep: list[str] | None = None) -> DataFrame:
        """Score each row's term array: ``keep..., log_odds, score, prediction``.

        Terms outside the vocabulary are ignored; a row without known terms gets the prior.
        """
        return score_terms(df, terms_col, self.sized(self.weights), self.bias, keep or [])

    def save(self, path: str) -> str:
        """Write the model as tables under a new version folder of ``path``.

        The settings table is written last; a version counts as complete once it exists, so a
        reader never picks up a half-written model and an earlier one stays in place until then.
        """
        version = f"v={dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        base = f"{path.rstrip('/')}/{version}"
        self.priors.coalesce(1).write.parquet(f"{base}/priors")
        self.terms.write.parquet(f"{base}/terms")
        self.weights.write.parquet(f"{base}/weights")
        if self.lexicon is not None:
            self.lexicon.select("word").distinct().write.parquet(f"{base}/lexicon")
        s = self.settings
        row = (s.get("profile", "service"), "additive", float(s.get("alpha", 1.0)),
               int(s["vocabulary_size"]), int(s["n_docs"]), "character" if self.lexicon is None else "word")
        self.spark.createDataFrame([row], SETTINGS_SCHEMA).coalesce(1).write.parquet(f"{base}/settings")
        return base

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SentimentModel":
        """Load the newest complete model version under ``path`` (or a version folder itself)."""
        path = path.rstrip("/")
        versions = complete_versions(spark, path, "settings/_SUCCESS")
        base = f"{path}/{versions[0]}" if versions else path
        settings = spark.read.schema(SETTINGS_SCHEMA).parquet(f"{base}/settings").collect()[0].asDict()
        priors = [
            (r.label, r.n_docs, r.n_tokens, r.log_prior)
            for r in spark.read.schema(PRIORS_SCHEMA).parquet(f"{base}/priors").orderBy("label").collect()
        ]
        terms = spark.read.schema("term string, label int, n long, log_prob double").parquet(f"{base}/terms")
        weights = spark.read.schema("term string, weight double").parquet(f"{base}/weights")
        settings["path"] = base
        words = settings["segmentation"] == "word"
        lexicon = spark.read.schema("word string").parquet(f"{base}/lexicon") if words else None
        return cls(spark, priors, terms, weights, settings, lexicon)


def fit(docs: DataFrame, terms_col: str = "terms", label_col: str = "label", alpha: float = 1.0,
        profile: str = "service") -> SentimentModel:
    """Fit the model on documents with a 0/1 label and a term array.

    Every document counts towards the priors, including repeats and documents without terms.
    Raises ``ValueError`` for labels other than 0 and 1 or when a class has no document.
    """
    marked = docs.select(
        F.col(label_col).alias("label"),
        F.explode(F.concat(F.col(terms_col), F.array(F.lit(None).cast("string")))).alias("term"),
    )
    return fit_occurrences(marked, alpha, profile)


def class_counts(occurrences: DataFrame) -> DataFrame:
    """Occurrences ``label, term`` counted per term and class. Each document also contributes one row
    with a null term (its marker), so the null term's counts are those of documents."""
    return occurrences.groupBy("term").agg(
        F.count(F.when(F.col("label") == 0, 1)).alias("n0"),
        F.count(F.when(F.col("label") == 1, 1)).alias("n1"),
        F.count(F.when(~F.col("label").isin(0, 1) | F.col("label").isNull(), 1)).alias("n_other"),
    )


def fit_occurrences(occurrences: DataFrame, alpha: float = 1.0, profile: str = "service",
                    lexicon: DataFrame | None = None) -> SentimentModel:
    """Fit the model from term occurrences, see ``class_counts``."""
    return fit_counts(class_counts(occurrences), alpha, profile, lexicon)


def extend(model: SentimentModel, occurrences: DataFrame) -> SentimentModel:
    """The model of the documents behind ``model`` and those of ``occurrences`` together.

    Counts add up, so the earlier documents are not read again; ``model`` itself stays as it is.
    """
    both = model.counts().unionByName(class_counts(occurrences))
    added = both.groupBy("term").agg(*(F.sum(c).alias(c) for c in ("n0", "n1", "n_other")))
    return fit_counts(added, model.settings["alpha"], model.profile, model.lexicon)


def fit_counts(counts: DataFrame, alpha: float = 1.0, profile: str = "service",
               lexicon: DataFrame | None = None) -> SentimentModel:
    """Fit the model from the counts of ``class_counts``.

    Counts may be fractions, from documents that belong to a class by a share only. The model's tables
    show such counts rounded; its probabilities are exact.
    """
    spark = counts.sparkSession
    counts = materialize(counts, "model-counts")
    known = F.col("term").isNotNull()
    totals = counts.agg(
        F.sum(F.when(~known, F.col("n0"))).alias("n_docs0"),
        F.sum(F.when(~known, F.col("n1"))).alias("n_docs1"),
        F.sum(F.when(~known, F.col("n_other"))).alias("n_other"),
        F.count(F.when(known, 1)).alias("v"),
        F.sum(F.when(known, F.col("n0"))).alias("s0"),
        F.sum(F.when(known, F.col("n1"))).alias("s1"),
    ).collect()[0]
    n_docs0, n_docs1 = totals.n_docs0 or 0, totals.n_docs1 or 0
    if totals.n_other:
        raise ValueError(f"labels must be 0 or 1; {totals.n_other} training documents have another label")
    if n_docs0 == 0 or n_docs1 == 0:
        raise ValueError("both classes need at least one training document")
    v, s0, s1 = totals.v, totals.s0 or 0, totals.s1 or 0
    n = n_docs0 + n_docs1
    priors = [
        (0, round(n_docs0), round(s0), math.log(n_docs0 / n)),
        (1, round(n_docs1), round(s1), math.log(n_docs1 / n)),
    ]
    denom0 = float(s0 + alpha * v)
    denom1 = float(s1 + alpha * v)

    def log_prob(n_col, denom):
        return F.log((F.col(n_col) + F.lit(alpha)) / F.lit(denom))

    vocab_counts = counts.where(known).select("term", "n0", "n1")
    terms = vocab_counts.select(
        "term",
        F.inline(F.array(
            F.struct(F.lit(0).alias("label"), F.round("n0").cast("long").alias("n"), log_prob("n0", denom0).alias("log_prob")),
            F.struct(F.lit(1).alias("label"), F.round("n1").cast("long").alias("n"), log_prob("n1", denom1).alias("log_prob")),
        )),
    )
    weights = vocab_counts.select(
        "term", (log_prob("n1", denom1) - log_prob("n0", denom0)).alias("weight")
    )
    settings = {"profile": profile, "alpha": alpha, "vocabulary_size": v, "n_docs": round(n)}
    return SentimentModel(spark, priors, terms, weights, settings, lexicon)


def cross_weights(occurrences: DataFrame, groups: int, alpha: float = 1.0) -> tuple[DataFrame, list[float], int]:
    """For each of ``groups`` groups of documents, the model of all documents outside it.

    ``occurrences`` has ``group, n0, n1, term``: a term's or marker's occurrence in a text that stands for ``n0``
    documents of class 0 and ``n1`` of class 1. Returns a table of ``term`` with ``weight0``, ``weight1``, ... (null
    where a model lacks the term), the models' biases, and the size of the whole vocabulary.
    """
    each = range(groups)
    outside = lambda g, n: F.sum(F.when(F.col("group") != g, F.col(n)).otherwise(0)).alias(f"{n}_{g}")
    counts = materialize(
        occurrences.groupBy("term").agg(*(outside(g, n) for g in each for n in ("n0", "n1"))), "cross-counts")
    known = F.col("term").isNotNull()
    seen = lambda g: F.col(f"n0_{g}") + F.col(f"n1_{g}") > 0
    totals = counts.groupBy(known.alias("known")).agg(
        F.count(F.lit(1)).alias("v"), *(F.count_if(seen(g)).alias(f"v_{g}") for g in each),
        *(F.sum(f"{n}_{g}").alias(f"{n}_{g}") for g in each for n in ("n0", "n1"))).collect()
    docs = next((row for row in totals if not row.known), None)
    terms = next((row for row in totals if row.known), None)
    if docs is None or not all(docs[f"{n}_{g}"] for g in each for n in ("n0", "n1")):
        raise ValueError("both classes need at least one training document outside every group")
    biases = [math.log(docs[f"n1_{g}"] / docs[f"n0_{g}"]) for g in each]

    def weight(g: int) -> Column:
        if terms is None:
            return F.lit(None).cast("double")
        log_prob = lambda n: F.log((F.col(f"{n}_{g}") + alpha) / (terms[f"{n}_{g}"] + alpha * terms[f"v_{g}"]))
        return F.when(seen(g), log_prob("n1") - log_prob("n0"))

    weights = counts.where(known).select("term", *(weight(g).alias(f"weight{g}") for g in each))
    return weights, biases, terms.v if terms else 0


def score_terms(df: DataFrame, terms_col: str, weights: DataFrame, bias: float,
                keep: list[str]) -> DataFrame:
    """Log-odds, score and predicted label for every row of ``df``."""
    summed = sum_weights(df, terms_col, weights.select("term", F.col("weight").alias("_sum")), keep)
    log_odds = F.lit(bias) + F.col("_sum")
    return summed.select(
        *keep,
        log_odds.alias("log_odds"),
        probability(log_odds).alias("score"),
        F.when(log_odds > 0, 1).otherwise(0).alias("prediction"),
    )


def probability(log_odds: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-log_odds))


def sum_weights(df: DataFrame, terms_col: str, weights: DataFrame, keep: list[str]) -> DataFrame:
    """For every row of ``df``, the sum of each weight column over the row's terms.

    Each row is tagged right after its source so that repeated rows stay separate; its terms are
    exploded (a row without terms keeps one null term), joined to the weights and summed back.
    """
    keyed = df.select(*keep, F.col(terms_col).alias("_terms")).withColumn(
        "_rid", F.monotonically_increasing_id()
    )
    exploded = keyed.select("_rid", *keep, F.explode_outer("_terms").alias("term"))
    sums = [F.sum(F.coalesce(c, F.lit(0.0))).alias(c) for c in weights.columns if c != "term"]
    return exploded.join(weights, "term", "left").groupBy("_rid", *keep).agg(*sums).drop("_rid")
