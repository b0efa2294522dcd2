"""Jobs that improve the sentiment model and its dictionary: doubtful labels for review, adaptation to current
posts, calibrated topic scores, and new words."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmood.functions import text as tx
from trendmood.operators import new_words as nw
from trendmood.operators.naive_bayes import (
    BROADCAST_TERMS, SentimentModel, class_counts, cross_weights, fit_counts, sum_weights,
)
from trendmood.plans.corpus import documents, stop_words, term_occurrences, training_occurrences, with_terms
from trendmood.plans.pages import page_posts, saved_model, topic_posts
from trendmood.session import materialize, run_dir
from trendmood.sources.tables import read_table


def suspect_labels(spark: SparkSession, base_dir: str, groups: int = 5, least: float = 3.0) -> DataFrame:
    """Training texts whose label a model that never saw them contradicts, with log-odds above ``least``.

    Texts are dealt to ``groups`` by their checksum, and each group is judged by a model of the others. All
    these models come from one count of the terms, since a group's counts can be taken from the total.
    """
    texts = documents(spark, base_dir, "train").groupBy("text").agg(
        F.count_if(F.col("label") == 0).alias("n0"), F.count_if(F.col("label") == 1).alias("n1"))
    texts = materialize(texts.select(
        F.monotonically_increasing_id().alias("text_no"), "*", (F.crc32("text") % groups).cast("int").alias("group")), "labelled-texts")
    occurrences = term_occurrences(texts, stop_words(spark, base_dir), keep=("group", "n0", "n1"), marker=True)
    weights, biases, n_terms = cross_weights(occurrences, groups)

    terms = texts.withColumn("terms", tx.prepared_terms(F.col("text")))
    sized = F.broadcast(weights) if n_terms * groups <= BROADCAST_TERMS else weights
    sums = sum_weights(terms, "terms", sized, ["text_no", "group", "n0", "n1"])
    own = F.get(F.array(*(F.col(f"weight{g}") + F.lit(bias) for g, bias in enumerate(biases))), F.col("group"))
    label = lambda value, n, against: F.struct(F.lit(value).alias("label"), F.col(n).alias("n_docs"), against.alias("contradiction"))
    judged = sums.select("text_no", F.inline(F.array(label(0, "n0", own), label(1, "n1", -own))))
    found = judged.where((F.col("n_docs") > 0) & (F.col("contradiction") > least))
    return texts.select("text_no", "text").join(found, "text_no").select("text", "label", "n_docs", "contradiction")


def adapt_model(spark: SparkSession, base_dir: str, out: str | None = None, rounds: int = 10) -> DataFrame:
    """Let the model learn from unlabelled posts as well, and report its accuracy round by round.

    In each round the posts count for both classes, by the shares that the last model gave them. The most
    accurate model is saved under ``out``; of equal ones the earliest. The driver holds one row per round.
    """
    labelled = materialize(class_counts(training_occurrences(spark, base_dir, marker=True)), "labelled-counts")
    posts = page_posts(spark, base_dir).select(F.lit(None).cast("int").alias("label"), "text").distinct()
    texts = posts.unionByName(documents(spark, base_dir, "test").select("label", "text"))
    texts = with_terms(texts, stop_words(spark, base_dir)).select(
        F.monotonically_increasing_id().alias("text_no"), "label", "terms")
    # dealt by number once, so that no round moves the terms again; only scores and sums per term travel
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = materialize(texts, "adaptation-texts").repartition(parts, "text_no").persist(StorageLevel.DISK_ONLY)
    unlabelled = texts.where("label is null").select(
        "text_no", F.concat("terms", F.array(F.lit(None).cast("string"))).alias("terms"))

    shares = unlabelled.select("text_no", F.lit(0.0).alias("in0"), F.lit(0.0).alias("in1"))
    models, figures = [], []
    try:
        for number in range(rounds + 1):
            learnt = unlabelled.join(shares, "text_no").select("in0", "in1", F.explode("terms").alias("term")).groupBy("term").agg(
                F.sum("in0").alias("n0"), F.sum("in1").alias("n1"), F.lit(0).cast("long").alias("n_other"))
            counts = labelled.unionByName(learnt).groupBy("term").agg(*(F.sum(c).alias(c) for c in ("n0", "n1", "n_other")))
            model = fit_counts(counts)
            scored = materialize(model.score(texts, "terms", ["text_no", "label"]), "adaptation-scores")
            right = (F.col("prediction") == F.col("label")).cast("double")
            figures.append((number, *scored.agg(F.avg(right), F.avg(F.when(F.col("label").isNull(), F.col("score")))).first()))
            models.append(model)
            shares = scored.where("label is null").select("text_no", (1 - F.col("score")).alias("in0"), F.col("score").alias("in1"))
    finally:
        texts.unpersist()
    best = min(figures, key=lambda row: (-(row[1] or 0.0), row[0]))
    models[best[0]].save(out or run_dir(spark, "models-adapted"))
    return spark.createDataFrame(figures, "round int, accuracy double, mean_score double")


def calibration(scored: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The never falling step function of ``x`` that lies closest to the 0/1 ``label``, as the places where its
    steps begin or end, and its values there.

    Spark pools the points of each partition; the driver receives only steps. Their number grows much more
    slowly than the rows, since every step needs a share of positive labels of its own.
    """
    points = materialize(scored.groupBy("x").agg(F.avg("label").alias("label"), F.count(F.lit(1)).cast("double").alias("n")), "calibration")
    if points.isEmpty():
        return np.array([]), np.array([])
    fitted = IsotonicRegression(featuresCol="x", labelCol="label", weightCol="n").fit(points)
    return fitted.boundaries.toArray(), fitted.predictions.toArray()


def calibrated(spark: SparkSession, x: Column, places: np.ndarray, values: np.ndarray) -> Column:
    """The value of the last step that begins at or below ``x``, or of the first one; null without steps."""
    if not len(places):
        return F.lit(None).cast("double")
    steps = spark.sparkContext.broadcast((places, values))

    @F.pandas_udf("double")
    def look_up(column: pd.Series) -> pd.Series:
        starts, levels = steps.value
        return pd.Series(levels[np.maximum(np.searchsorted(starts, column, side="right") - 1, 0)])

    return look_up(x)


def calibrated_sentiment(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Each topic's mean sentiment, plain and corrected by how often such scores were right on the test file."""
    model = SentimentModel.load(spark, model_path or saved_model(spark, base_dir))
    x = F.round("log_odds", 9).alias("x")
    test = model.score(model.with_terms(documents(spark, base_dir, "test")), "terms", ["label"]).select(x, "label")
    steps = calibration(test)
    posts = model.score(model.with_terms(topic_posts(spark, base_dir)), "terms", ["title"]).select("title", "score", x)
    return posts.withColumn("calibrated", calibrated(spark, F.col("x"), *steps)).groupBy("title").agg(
        F.count(F.lit(1)).alias("n_posts"), F.avg("score").alias("raw_score"), F.avg("calibrated").alias("calibrated_score"))


def new_words(spark: SparkSession, base_dir: str, out: str | None = None, min_count: int = 10,
              min_cohesion: float = 3.0, min_freedom: float = 1.0) -> DataFrame:
    """Words of two to four Han characters that posts use and the dictionary lacks.

    The dictionary with these words added, each with its number of places as frequency, is saved under ``out``.
    """
    texts = page_posts(spark, base_dir).select("text").distinct()
    single = F.char_length("word") == 1
    figures = materialize(nw.string_figures(nw.string_neighbours(texts)).where(single | (F.col("n") >= min_count)), "han-strings")
    n_chars = figures.where(single).agg(F.sum("n")).first()[0] or 0
    lexicon = read_table(spark, base_dir, "lexicon", spread_out=False)
    words = nw.cohesive(figures, n_chars, min_count, min_cohesion, min_freedom).join(lexicon.select("word"), "word", "left_anti")
    words = materialize(words.select("word", "n", "cohesion", "freedom"), "new-words")
    added = words.select("word", F.col("n").alias("freq"), F.lit(None).cast("string").alias("tag"))
    lexicon.unionByName(added).write.parquet(out or run_dir(spark, "lexicons"))
    return words
