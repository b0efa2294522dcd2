"""Streaming jobs that watch single topics: bursts of messages, alerts, missed searches, and a live mean
that counts retried messages once.

What a job must remember lies in folders under ``out``, one per micro-batch and named by its id. A batch
replayed after a failure writes a second folder with the same rows, and readers take one of them. So the
order in which records arrive, the cut into batches and restarts do not change a result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendmood.functions.timefmt import floor_time
from trendmood.operators.windows import topic_sentiment
from trendmood.plans.pages import extract, search_url
from trendmood.sources import messages as ms
from trendmood.sources.fs import one_per_batch
from trendmood.streaming.consumer import run_stream

BLOCK = 600  # seconds over which a topic's mood is judged, the pause between crawls


def store_batches(stream: DataFrame, out: str, name: str, available_now: bool = True, trigger: str | None = None):
    """Write every micro-batch of ``stream`` to a folder of its own under ``out/name``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(f"{out}/{name}/b{batch_id:012d}-{uuid.uuid4().hex[:8]}")

    return run_stream(stream.writeStream.option("checkpointLocation", f"{out}/_checkpoints/{name}").foreachBatch(write), available_now, trigger)


def stored(spark: SparkSession, out: str, name: str, schema: str) -> DataFrame:
    """The rows of all batches, with ``_batch``, the id of theirs."""
    paths = one_per_batch(spark, f"{out}/{name}")
    rows = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    return rows.withColumn("_batch", F.regexp_extract(F.col("_metadata.file_path") if paths else F.lit(""), r"/b(\d+)-[^/]*/[^/]*$", 1).try_cast("long"))


def report_once(rows: DataFrame, out: str, name: str, key: list[str]) -> DataFrame:
    """Append those of ``rows`` whose ``key`` was never reported to ``out/name``; all reported rows."""
    spark = rows.sparkSession
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    before = stored(spark, out, name, schema)
    number = len(one_per_batch(spark, f"{out}/{name}"))
    rows.join(before.select(key), key, "left_anti").write.parquet(f"{out}/{name}/b{number:012d}-{uuid.uuid4().hex[:8]}")
    return stored(spark, out, name, schema).drop("_batch")


# ---- mood alerts ------------------------------------------------------------------------------

BLOCK_SCHEMA = "title string, block_start timestamp, total double, n long, latest timestamp"


def store_moods(records: DataFrame, out: str, **run):
    """Add up the scores of each topic and ten-minute block in every micro-batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy("title", floor_time(F.col("timestamp"), BLOCK).alias("block_start")).agg(
            F.sum("sentiment_score").alias("total"), F.count(F.lit(1)).alias("n"), F.max("timestamp").alias("latest"))
        sums.write.parquet(f"{out}/moods/b{batch_id:012d}-{uuid.uuid4().hex[:8]}")

    writer = ms.decoded_messages(records).writeStream.option("checkpointLocation", f"{out}/_checkpoints/moods").foreachBatch(write)
    return run_stream(writer, run.get("available_now", True), run.get("trigger"))


def judge_moods(moods: DataFrame) -> DataFrame:
    """Turns and silences of every topic among the blocks that are over.

    A topic turns when a block's mean score lies on the other side of 0.5 than that of its latest earlier
    block with messages; it falls silent in the first block without any.
    """
    step = F.expr(f"INTERVAL {BLOCK} SECONDS")
    latest = moods.agg(F.max("latest")).first()[0]
    over = lambda start: start + step <= F.lit(latest)
    order = Window.partitionBy("title").orderBy("block_start")
    blocks = moods.groupBy("title", "block_start").agg((F.sum("total") / F.sum("n")).alias("avg_score")).select(
        "*", F.lag("avg_score").over(order).alias("previous_score"), F.lead("block_start").over(order).alias("_next"))
    positive = lambda score: F.round(score, 9) >= 0.5
    turned = blocks.where(over(F.col("block_start")) & (positive(F.col("avg_score")) != positive(F.col("previous_score")))).select(
        "title", "block_start", F.lit("turned").alias("kind"), "avg_score", "previous_score")
    following = F.col("block_start") + step
    silent = blocks.where((F.col("_next").isNull() | (F.col("_next") > following)) & over(following)).select(
        "title", following.alias("block_start"), F.lit("silent").alias("kind"), F.lit(None).cast("double").alias("avg_score"), F.col("avg_score").alias("previous_score"))
    return turned.unionByName(silent)


# ---- missed searches --------------------------------------------------------------------------

WAIT = "INTERVAL 10 MINUTES"
TOPIC_SCHEMA = "hot_page_id long, row_pos int, sweep_id long, listed_at timestamp, rank int, title string, url string"
SEEN_SCHEMA = "sweep_id long, url string, fetched_at timestamp"


def ranked_stream(hot_pages: DataFrame) -> DataFrame:
    """Ranked topics of arriving hot-list pages with the search page each should get. A page also gives one
    row without a title, which tells that it was fetched."""
    found = extract(hot_pages, "hot", ("page_id", "sweep_id", "fetched_at")).select(
        F.col("page_id").alias("hot_page_id"), "row_pos", "sweep_id", F.col("fetched_at").alias("listed_at"), "rank", "title", search_url(F.col("title")).alias("url"))
    none = {name: F.lit(None).cast(kind).alias(name) for name, kind in (part.split() for part in TOPIC_SCHEMA.split(", "))}
    return found.unionByName(hot_pages.select(*((F.col("fetched_at").alias(n) if n == "listed_at" else c) for n, c in none.items())))


def missed(topics: DataFrame, searches: DataFrame) -> DataFrame:
    """Topics without a search page fetched within ten minutes of their hot list, once that time is over, that
    is when both tables hold a later page."""
    latest = [df.agg(F.max(name)).first()[0] for df, name in ((topics, "listed_at"), (searches, "fetched_at"))]
    if None in latest:
        return topics.limit(0)
    due = topics.where(F.col("title").isNotNull() & (F.col("listed_at") + F.expr(WAIT) < F.lit(min(latest))))
    s = searches.select(F.col("sweep_id").alias("_sweep"), F.col("url").alias("_url"), "fetched_at")
    in_time = (F.col("fetched_at") >= F.col("listed_at")) & (F.col("fetched_at") <= F.col("listed_at") + F.expr(WAIT))
    return due.join(s, (F.col("sweep_id") == F.col("_sweep")) & (F.col("url") == F.col("_url")) & in_time, "left_anti")


# ---- live mean without retries ----------------------------------------------------------------

PAUSE = 120  # seconds after which an equal message is a new one
RECORD_SCHEMA = "topic string, partition int, offset long, timestamp timestamp, title string, sentiment_score double, copy string"
WINDOW_SCHEMA = "window_start timestamp, window_end timestamp, title string, avg_score double, n_records long"


def with_copies(records: DataFrame) -> DataFrame:
    """Decodable records with ``copy``, a digest that records with equal key and value bytes share."""
    size = F.coalesce(F.length("key"), F.lit(-1)).cast("string")
    named = records.withColumn("copy", F.sha2(F.concat(size.cast("binary"), F.lit(":").cast("binary"), F.coalesce("key", F.lit(b"")), F.coalesce("value", F.lit(b""))), 256))
    decoded = ms.decode_records(named, ("topic", "partition", "offset", "timestamp", "copy"))
    return decoded.where("status = 'ok'").select("topic", "partition", "offset", "timestamp", "title", "sentiment_score", "copy")


def retried(pause: int = PAUSE) -> Column:
    """Whether a copy of the record is stamped at most ``pause`` seconds earlier."""
    order = Window.partitionBy("copy").orderBy("timestamp", "topic", "partition", "offset")
    before = F.lag("timestamp").over(order)
    return F.coalesce(F.unix_micros("timestamp") - F.unix_micros(before) <= pause * 1_000_000, F.lit(False))


def keep_retry_free(records: DataFrame, out: str, **run):
    """Keep the sliding mean per topic in ``out/windows``, with retried messages counted once.

    Each micro-batch writes the windows that it changes: those of its own records, and those of later copies,
    which an earlier record arriving late turns into retries. A window left without records gets a count of 0.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.parquet(f"{out}/records/b{batch_id:012d}-{uuid.uuid4().hex[:8]}")
        everything = stored(spark, out, "records", RECORD_SCHEMA).where(F.col("_batch") <= batch_id)
        reach = Window.partitionBy("copy").orderBy(F.unix_micros("timestamp")).rangeBetween(-PAUSE * 1_000_000, 0)
        span = everything.where(F.col("_batch") == batch_id).agg(F.min("timestamp"), F.max("timestamp")).first()
        if span[0] is None:
            return
        near = lambda before, after: F.col("timestamp").between(F.lit(span[0]) - F.expr(f"INTERVAL {before} SECONDS"), F.lit(span[1]) + F.expr(f"INTERVAL {after} SECONDS"))
        new = F.max((F.col("_batch") == batch_id).cast("int")).over(reach) == 1
        touched = everything.where(near(0, PAUSE)).withColumn("_new", new).where("_new")
        changed = topic_sentiment(touched).select("window_start", "window_end", "title")
        clean = everything.where(near(PAUSE + 60, PAUSE + 60)).withColumn("_retry", retried()).where("not _retry")
        now = changed.join(topic_sentiment(clean), ["window_start", "window_end", "title"], "left")
        now.select("window_start", "window_end", "title", "avg_score", F.coalesce("n_records", F.lit(0)).alias("n_records")).write.parquet(
            f"{out}/windows/b{batch_id:012d}-{uuid.uuid4().hex[:8]}")

    writer = with_copies(records).writeStream.option("checkpointLocation", f"{out}/_checkpoints/windows").foreachBatch(update)
    return run_stream(writer, run.get("available_now", True), run.get("trigger"))


def read_retry_free(spark: SparkSession, out: str) -> DataFrame:
    """The table that ``keep_retry_free`` keeps: the latest row of every window and topic."""
    rows = stored(spark, out, "windows", WINDOW_SCHEMA)
    latest = rows.groupBy("window_start", "window_end", "title").agg(F.max_by(F.struct("avg_score", "n_records"), "_batch").alias("_row"))
    return latest.select("window_start", "window_end", "title", "_row.*").where("n_records > 0")
