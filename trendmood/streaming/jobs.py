"""Streaming jobs over a folder of stored tables, each a function ``(spark, base_dir)``.

The stored record and page tables are replayed as file streams and processed to the end
(``availableNow``), which gives the final state a long-running query would reach; pass
``available_now=False`` to the functions in ``streaming.consumer`` and ``streaming.scoring`` to
run them continuously. A job that is given the ``out`` folder of an earlier run continues from its
checkpoint; without one it starts in a new folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmood.operators.naive_bayes import SentimentModel
from trendmood.operators.windows import topic_sentiment
from trendmood.plans.messages import AS_OF
from trendmood.plans.model import train_model
from trendmood.plans.pages import _topics_with_url, saved_model
from trendmood.session import materialize, run_dir
from trendmood.sources import snapshots as sn
from trendmood.sources import messages as ms
from trendmood.sources.fs import complete_versions
from trendmood.streaming import consumer as cs
from trendmood.streaming import scoring as sc
from trendmood.streaming import topics as tp


def topic_sentiment_stream(spark: SparkSession, base_dir: str, as_of: str | dt.datetime = AS_OF, out: str | None = None) -> DataFrame:
    """The consumer job: live 30 s / 10 s sliding mean per topic in complete mode, served as a
    named table; returns the final live table. A clock writes a snapshot every ten seconds meanwhile."""
    out = out or run_dir(spark, "consumer")
    clock = cs.snapshot_clock(spark, f"{out}/live", f"{out}/snapshots", out, as_of=as_of)
    try:
        cs.consume(cs.record_stream(spark, base_dir), out, snapshot_as_of=as_of)
    finally:
        clock.stop()
    return cs.latest_live(spark, f"{out}/live")


def serve_topic_sentiment(spark: SparkSession, records: DataFrame, out: str, trigger: str = "10 seconds") -> list:
    """The consumer as a service: keeps the live table up to date and writes a snapshot every ten seconds, also
    while no records arrive. Returns the two running queries."""
    clock = cs.snapshot_clock(spark, f"{out}/live", f"{out}/snapshots", out)
    return [cs.consume(records, out, available_now=False, trigger=trigger), clock]


def stream_watermark(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Sliding mean in append mode with a 2-minute watermark: each window is emitted once."""
    out = out or run_dir(spark, "watermarked")
    cs.watermarked(cs.record_stream(spark, base_dir), out)
    return spark.read.schema(cs.LIVE_SCHEMA).parquet(f"{out}/windows")


def stream_snapshot(spark: SparkSession, base_dir: str, as_of: str | dt.datetime = AS_OF, out: str | None = None) -> DataFrame:
    """Run the consumer over the stored stream and return its newest snapshot of the latest
    ended window (as of ``as_of``); continuously, ``consumer.snapshot_clock`` writes one every
    10 seconds."""
    out = out or run_dir(spark, "consumer")
    cs.consume(cs.record_stream(spark, base_dir), out, snapshot_as_of=as_of)
    return sn.read_snapshot(spark, f"{out}/snapshots")


def land_score_records(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Land the record stream as decoded rows (partitioned by hour) plus a quarantine table."""
    out = out or run_dir(spark, "landing")
    cs.land_records(cs.record_stream(spark, base_dir), out)
    return cs.read_landed(spark, out).select(*cs.LANDED_COLUMNS)


def stream_score(spark: SparkSession, base_dir: str, out: str | None = None, model_path: str | None = None) -> DataFrame:
    """Score posts as search pages arrive, against the static hot list, with the saved model."""
    model = SentimentModel.load(spark, model_path or saved_model(spark, base_dir))
    out = out or run_dir(spark, "stream-score")
    # read anew at each start, so that a restarted job knows the hot lists that came since
    topics = materialize(_topics_with_url(spark, base_dir).select(
        F.col("page_id").alias("hot_page_id"), "row_pos", "sweep_id", "rank", "title", "url"), "ranked-topics")
    sc.score_stream(sc.page_stream(spark, base_dir), topics, model, out)
    return sc.read_scored(spark, out)


def live_topic_sentiment(spark: SparkSession, base_dir: str, out: str | None = None,
                         model_path: str | None = None) -> DataFrame:
    """The whole service: hot-list and search pages arrive as streams, every post of a ranked topic is
    scored by a model on dictionary words and published, and the messages give the sliding means."""
    out = out or run_dir(spark, "service")
    if model_path is None:
        model_path = f"{out}/model"
        if not complete_versions(spark, model_path, "settings/_SUCCESS"):
            train_model(spark, base_dir, "service", "word").save(model_path)
    model = SentimentModel.load(spark, model_path)
    hot, search = (sc.page_stream(spark, base_dir, f"{name}.parquet") for name in ("hot_pages", "search_pages"))
    sc.publish_stream(sc.topic_post_stream(hot, search), model, out)
    return topic_sentiment(ms.decoded_messages(sc.read_published(spark, out)))


def message_bursts(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Bursts of messages on each topic: when each began and ended, its messages and their mean score."""
    out = out or run_dir(spark, "bursts")
    cs.keep_bursts(cs.record_stream(spark, base_dir), out)
    return cs.read_bursts(spark, out)


def mood_alerts(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Alerts for topics whose mood turned or that fell silent, each sent once.

    Arriving messages are added up first; blocks are judged when the stream is read to its end.
    """
    out = out or run_dir(spark, "mood-alerts")
    tp.store_moods(cs.record_stream(spark, base_dir), out)
    moods = tp.stored(spark, out, "moods", tp.BLOCK_SCHEMA)
    return tp.report_once(tp.judge_moods(moods), out, "alerts", ["title", "block_start"])


def missed_searches(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Ranked topics that got no search page within ten minutes of their hot list, each reported once."""
    out = out or run_dir(spark, "missed-searches")
    hot, search = (sc.page_stream(spark, base_dir, f"{name}.parquet") for name in ("hot_pages", "search_pages"))
    tp.store_batches(tp.ranked_stream(hot), out, "ranked")
    tp.store_batches(search.select("sweep_id", "url", "fetched_at"), out, "searches")
    topics = tp.stored(spark, out, "ranked", tp.TOPIC_SCHEMA).drop("_batch")
    found = tp.missed(topics, tp.stored(spark, out, "searches", tp.SEEN_SCHEMA).drop("_batch"))
    return tp.report_once(found, out, "missed", ["hot_page_id", "row_pos"])


def retry_free_sentiment(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """The sliding mean per topic with retried messages counted once, kept in a stored table."""
    out = out or run_dir(spark, "retry-free")
    tp.keep_retry_free(cs.record_stream(spark, base_dir), out)
    return tp.read_retry_free(spark, out)
