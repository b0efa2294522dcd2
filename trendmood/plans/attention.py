"""Jobs that relate score messages and posts to the attention a topic had on the hot list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendmood.operators.timejoin import latest_before, within_intervals
from trendmood.plans.messages import decoded
from trendmood.plans.pages import hot_list, topic_posts
from trendmood.plans.topics import ranked_lists, spells
from trendmood.session import materialize
from trendmood.sources.tables import read_table


def message_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every score message with the rank and heat that its topic had on the latest hot list that ranked it
    at or before the message's time. Messages on topics never ranked before keep nulls."""
    lists = hot_list(spark, base_dir).select(
        "title", F.col("fetched_at").alias("timestamp"), F.col("page_id").alias("hot_page_id"), "row_pos", "rank", "heat")
    found = latest_before(decoded(spark, base_dir), lists, "title", "timestamp", [F.col("hot_page_id"), -F.col("row_pos")])
    return found.select("topic", "partition", "offset", "timestamp", "title", "sentiment_score", "entry.hot_page_id",
                        F.col("entry.timestamp").alias("listed_at"), "entry.rank", "entry.heat")


def spell_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and mean sentiment of the messages on each topic while it trended, for every trending spell.

    A spell ends with the first hot list that no longer ranks the topic; ``ended_at`` is null while it runs.
    """
    ranked, numbers = ranked_lists(spark, base_dir)
    entries = ranked.groupBy("list", "title").agg(F.min("rank").alias("rank")).join(numbers, "list").select(
        "list_no", "list.*", "title", "rank", F.lit(None).cast("long").alias("n_posts"), F.lit(None).cast("double").alias("score"))
    following = numbers.select((F.col("list_no") - 1).alias("last_no"), F.col("list.fetched_at").alias("ended_at"))
    found = materialize(spells(entries).join(following, "last_no", "left").select("title", "first_page_id", "first_seen", "ended_at"), "spells")
    counted = within_intervals(decoded(spark, base_dir).select("title", "timestamp", "sentiment_score"), found, "title", "timestamp", "first_seen", "ended_at")
    sums = counted.groupBy("title", "first_page_id").agg(F.count(F.lit(1)).alias("_n"), F.avg("sentiment_score").alias("avg_score"))
    return found.join(sums, ["title", "first_page_id"], "left").select(
        "title", "first_page_id", "first_seen", "ended_at", F.coalesce("_n", F.lit(0)).alias("n_records"), "avg_score")


def post_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts of a topic that appeared or vanished since its previous crawl, copies counted.

    Each text's number counts for its own sweep and against the topic's next one, so one aggregation gives
    the difference of the two, whatever they hold.
    """
    starts = read_table(spark, base_dir, "hot_pages", spread_out=False).groupBy("sweep_id").agg(F.min("fetched_at").alias("started"))
    counts = materialize(topic_posts(spark, base_dir).groupBy("title", "sweep_id", "text").agg(F.count(F.lit(1)).alias("n")), "post-counts")
    order = Window.partitionBy("title").orderBy("started", "sweep_id")
    crawls = counts.select("title", "sweep_id").distinct().join(starts, "sweep_id").select(
        "title", "sweep_id", F.lag("sweep_id").over(order).alias("previous_sweep_id"), F.lead("sweep_id").over(order).alias("_next"))
    here = F.struct("sweep_id", "previous_sweep_id", F.col("n").alias("change"))
    later = F.struct(F.col("_next").alias("sweep_id"), F.col("sweep_id").alias("previous_sweep_id"), (-F.col("n")).alias("change"))
    both = counts.join(crawls, ["title", "sweep_id"]).select("title", "text", F.inline(F.array(here, later)))
    return both.where("sweep_id is not null and previous_sweep_id is not null").groupBy("title", "sweep_id", "text", "previous_sweep_id").agg(
        F.sum("change").alias("change")).where("change <> 0")
