"""Jobs that explain and follow trending topics: the words behind a topic's sentiment, the effect of a
retrained model, and the spells for which a topic stayed on the hot list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendmood.operators.naive_bayes import SentimentModel, extend, probability, sum_weights
from trendmood.operators.ordering import sorted_index
from trendmood.plans.corpus import corpus_lines, training_occurrences
from trendmood.plans.pages import hot_list, saved_model, scored_topic_posts, topic_posts
from trendmood.session import materialize, run_dir
from trendmood.sources import corpus as cp


def topic_drivers(spark: SparkSession, base_dir: str, model_path: str | None = None, k: int = 10) -> DataFrame:
    """Per topic, the ``k`` words that raise its posts' scores the most and the ``k`` that lower them.

    A word's contribution is its number of occurrences times its weight in the model on dictionary
    words. It is rounded to nine decimals to tell its direction and order; ties go by word.
    """
    model = SentimentModel.load(spark, model_path or saved_model(spark, base_dir, "word"))
    terms = model.with_terms(topic_posts(spark, base_dir).select("title", "text"))
    # an outer explode, because Spark would segment every post twice to skip empty ones beforehand
    counts = terms.select("title", F.explode_outer("terms").alias("term")).groupBy("title", "term").agg(
        F.count(F.lit(1)).alias("n"))
    pushed = counts.join(model.sized(model.weights), "term").withColumn("contribution", F.col("n") * F.col("weight"))
    rounded = F.round("contribution", 9)
    sided = pushed.withColumn("_size", F.abs(rounded)).where("_size > 0").withColumn(
        "direction", F.when(rounded > 0, "up").otherwise("down"))
    order = Window.partitionBy("title", "direction").orderBy(F.desc("_size"), "term")
    return sided.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k).select(
        "title", "direction", "position", "term", "n", "contribution")


def retrain_impact(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """How each topic's sentiment would change if the saved model also learnt from the test file.

    The extended model is saved under ``candidates`` in the model's folder, so jobs go on loading the
    old one until they are given that folder. Unusable new lines are stored with their reason.
    """
    path = model_path or saved_model(spark, base_dir)
    old = SentimentModel.load(spark, path)
    cp.corpus_rejects(corpus_lines(spark, base_dir, "test"), "test").write.parquet(
        f"{run_dir(spark, 'retraining')}/rejects")
    lines = training_occurrences(spark, base_dir, marker=True, profile=old.profile, lexicon=old.lexicon, split="test")
    new = SentimentModel.load(spark, extend(old, lines).save(f"{path}/candidates"))

    weights = new.weights.select("term", F.col("weight").alias("_new")).join(
        old.weights.select("term", F.col("weight").alias("_old")), "term", "left")
    sums = sum_weights(old.with_terms(topic_posts(spark, base_dir)), "terms", new.sized(weights), ["title"])
    scored = sums.select("title", probability(F.col("_old") + old.bias).alias("old"),
                         probability(F.col("_new") + new.bias).alias("new"))
    return scored.groupBy("title").agg(
        F.count(F.lit(1)).alias("n_posts"), F.avg("old").alias("old_score"), F.avg("new").alias("new_score"),
        F.count_if((F.col("old") > 0.5) != (F.col("new") > 0.5)).alias("n_flipped"))


def ranked_lists(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Ranked entries as ``list`` (its time and page), ``title`` and ``rank``, and the lists' numbers in order."""
    ranked = materialize(
        hot_list(spark, base_dir).select(F.struct("fetched_at", "page_id").alias("list"), "title", "rank"), "ranked")
    return ranked, sorted_index(ranked.select("list").distinct(), "list", "list_no")


def trending_spells(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Unbroken runs of hot lists that rank a topic, with the mood of its posts at both ends."""
    ranked, numbers = ranked_lists(spark, base_dir)
    moods = scored_topic_posts(spark, base_dir, model_path).groupBy(F.col("hot_page_id").alias("page_id"), "title").agg(
        F.count(F.lit(1)).alias("n_posts"), F.avg("sentiment_score").alias("score"))
    entries = (
        ranked.groupBy("list", "title").agg(F.min("rank").alias("rank")).join(numbers, "list")
        .select("list_no", "list.*", "title", "rank").join(moods, ["page_id", "title"], "left")
    )
    return spells(entries).drop("last_no")


def spells(entries: DataFrame, block: int = 1 << 16) -> DataFrame:
    """Join entries (one per title and list) with consecutive ``list_no`` into one row per spell.

    Runs are found within blocks of lists first. Only runs that touch the edge of a block can go on in
    the next, so a title on nearly every list never brings all its entries into one task.
    """
    place = F.struct("list_no", "page_id", "fetched_at")
    mood = F.when(F.col("n_posts") > 0, F.struct("list_no", "score"))
    parts = entries.select(
        "title", "list_no", F.floor(F.col("list_no") / block).alias("_block"), place.alias("first"), place.alias("last"),
        F.lit(1).alias("n_lists"), F.col("rank").alias("best_rank"), F.coalesce("n_posts", F.lit(0)).alias("n_posts"),
        mood.alias("first_mood"), mood.alias("last_mood"))
    in_block = Window.partitionBy("title", "_block").orderBy("list_no")
    runs = _joined(parts.withColumn("_run", F.col("list_no") - F.row_number().over(in_block)), "_block", "_run")

    inside = (F.col("first.list_no") % block > 0) & (F.col("last.list_no") % block < block - 1)
    across = Window.partitionBy("title", "_inside").orderBy("first.list_no")
    goes_on = F.col("first.list_no") == F.lag("last.list_no").over(across) + 1
    linked = (
        runs.withColumn("_inside", F.when(inside, F.col("first.list_no")))
        .withColumn("_starts", F.when(goes_on, 0).otherwise(1))
        .withColumn("_spell", F.sum("_starts").over(across))
    )
    return _joined(linked, "_inside", "_spell").select(
        "title", F.col("first.page_id").alias("first_page_id"), F.col("first.fetched_at").alias("first_seen"),
        F.col("last.fetched_at").alias("last_seen"), "n_lists", "best_rank", "n_posts",
        F.col("first_mood.score").alias("first_score"), F.col("last_mood.score").alias("last_score"), F.col("last.list_no").alias("last_no"))


def _joined(parts: DataFrame, *keys: str) -> DataFrame:
    lows, highs, sums = ("first", "best_rank", "first_mood"), ("last", "last_mood"), ("n_lists", "n_posts")
    return parts.groupBy("title", *keys).agg(
        *(F.min(c).alias(c) for c in lows), *(F.max(c).alias(c) for c in highs), *(F.sum(c).alias(c) for c in sums))
