"""Scoring posts as search pages arrive on a stream.

Each micro-batch of pages is handled as a batch job in ``foreachBatch``: posts are extracted,
joined to the ranked topics of their sweep (a static table) and scored with the model loaded
once before the stream starts, its weights broadcast when the vocabulary size allows. The batch's
rows go to a new folder named by batch id. The stream's checkpoint ensures no page is lost; a
replayed batch writes a second folder for the same batch id and readers take one folder per
batch, so nothing is scored twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmood.operators.naive_bayes import SentimentModel
from trendmood.plans.pages import PUBLISHED_COLUMNS, extract, score_posts, search_url
from trendmood.sources import messages as ms
from trendmood.sources.fs import one_per_batch
from trendmood.sources.tables import SCHEMAS, stream_table

PUBLISHED_SCHEMA = (
    "hot_page_id long, row_pos int, page_id long, post_pos int, sweep_id long, title string, "
    "sentiment_score double"
)


def page_stream(spark: SparkSession, path: str, file_name: str | None = "search_pages.parquet",
                max_files_per_trigger: int | None = None, spread: bool = True) -> DataFrame:
    """Stored search pages read as a stream of files, each micro-batch spread over the cluster's
    cores for HTML extraction. With ``spread=False`` the micro-batch keeps the source's file
    splits, which saves the exchange when each batch already spans many files."""
    reader = spark.readStream.schema(SCHEMAS["search_pages"]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = stream_table(spark, reader, path, file_name)
    return stream.repartition(spark.sparkContext.defaultParallelism) if spread else stream


def score_stream(pages: DataFrame, topics: DataFrame, model: SentimentModel, out: str,
                 available_now: bool = True, trigger: str = "10 seconds"):
    """Score every post of every page on the stream whose topic is ranked in ``topics``
    (``hot_page_id, row_pos, sweep_id, rank, title, url``); output goes to ``out/scored``."""

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        found = extract(batch.select("page_id", "sweep_id", "url", "html"), "posts",
                        ("page_id", "sweep_id", "url"))
        rows = topics.join(found, ["sweep_id", "url"])
        scored = score_posts(model, rows, PUBLISHED_COLUMNS[:-1]).select(*PUBLISHED_COLUMNS)
        scored.write.parquet(f"{out}/scored/b{batch_id:012d}-{uuid.uuid4().hex[:8]}")

    writer = (
        pages.select("page_id", "sweep_id", "url", "html").writeStream
        .option("checkpointLocation", f"{out}/_checkpoints/score")
        .foreachBatch(score_batch)
    )
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=trigger).start()


def topic_post_stream(hot_pages: DataFrame, search_pages: DataFrame) -> DataFrame:
    """Posts of ranked topics from two page streams, whichever page of a sweep arrives first.

    The join keeps the topics and posts seen so far in its state, without a time limit, because a page
    may come at any delay and still count.
    """
    topics = extract(hot_pages, "hot", ("page_id", "sweep_id")).select(
        F.col("page_id").alias("hot_page_id"), "row_pos", "sweep_id", "title", search_url(F.col("title")).alias("url"))
    found = extract(search_pages, "posts", ("page_id", "sweep_id", "url", "fetched_at"))
    return topics.join(found, ["sweep_id", "url"])


def publish_stream(posts: DataFrame, model: SentimentModel, out: str, available_now: bool = True,
                   trigger: str = "10 seconds"):
    """Score the posts of ``topic_post_stream`` and publish one message per post, stamped with the time
    its page was fetched, to one folder per micro-batch under ``out/messages``."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        scored = score_posts(model, batch, ["title", "fetched_at"])
        records = ms.to_records(scored, ts=F.col("fetched_at"))
        ms.write_messages(records, path=f"{out}/messages/b{batch_id:012d}-{uuid.uuid4().hex[:8]}")

    writer = posts.writeStream.option("checkpointLocation", f"{out}/_checkpoints/publish").foreachBatch(publish)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=trigger).start()


def read_published(spark: SparkSession, out: str) -> DataFrame:
    """All published messages as records: one complete folder per micro-batch."""
    paths = one_per_batch(spark, f"{out}/messages")
    return spark.read.schema(ms.RECORD_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], ms.RECORD_SCHEMA)


def read_scored(spark: SparkSession, out: str) -> DataFrame:
    """All scored rows: one complete output folder per micro-batch."""
    paths = one_per_batch(spark, f"{out}/scored")
    if not paths:
        return spark.createDataFrame([], PUBLISHED_SCHEMA)
    return spark.read.schema(PUBLISHED_SCHEMA).parquet(*paths).select(*PUBLISHED_COLUMNS)
