"""The consumer side as Structured Streaming: land decoded records, keep the live sliding mean
per topic, and publish snapshots of the latest ended window.

Every query has a checkpoint folder under the shared work folder. Sinks are either Spark's file
sink (exactly-once through its commit log) or ``foreachBatch`` writes into a new folder named by
batch id; a batch replayed after a failure writes the same rows again under the same batch id and
readers take one folder per batch, so a restart neither loses nor double-counts records.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmood.functions import messages as msg
from trendmood.operators import windows as wn
from trendmood.sources import messages as ms
from trendmood.sources import snapshots as sn
from trendmood.sources.fs import delete, newest_version
from trendmood.sources.tables import SCHEMAS, stream_table

LIVE_SCHEMA = "window_start timestamp, window_end timestamp, title string, avg_score double, n_records long"
BURST_SCHEMA = "title string, burst_start timestamp, burst_end timestamp, n_records long, avg_score double"


def spread_stream(stream: DataFrame) -> DataFrame:
    """Spread each micro-batch over the cluster's cores before per-record work.

    Source partitions follow the producer's keys: the hottest title and the constant key each
    fill one partition. Decoding after a round-robin exchange keeps those records off one task.
    """
    return stream.repartition(stream.sparkSession.sparkContext.defaultParallelism)


def record_stream(spark: SparkSession, path: str | None, file_name: str | None = "score_records.parquet",
                  max_files_per_trigger: int | None = None, fmt: str = "parquet", spread: bool = True,
                  **options) -> DataFrame:
    """Score records as a stream: a Kafka topic (``fmt='kafka'``) or a folder of record files.

    With ``file_name`` only the table of that name in ``path`` is read, be it one file or a folder of
    files, so a folder holding other tables can serve as the source.
    """
    if fmt == "kafka":
        stream = ms.read_messages(spark, "kafka", stream=True, **options)
    else:
        reader = spark.readStream.schema(SCHEMAS["score_records"]).format(fmt)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        stream = stream_table(spark, reader.options(**options), path, file_name)
    return spread_stream(stream) if spread else stream


def run_stream(writer, available_now: bool, trigger: str | None):
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=trigger or "10 seconds").start()


# ---- landing ----------------------------------------------------------------------------------

LANDED_COLUMNS = ["topic", "partition", "offset", "timestamp", "title", "sentiment_score", "payload_time"]
STORED_SCHEMA = (
    "topic string, partition int, offset long, timestamp timestamp, title string, sentiment_score double, "
    "payload_time string, status string, key binary, value binary, table string, hour string"
)


def hour_label(ts) -> F.Column:
    """UTC hour of a timestamp as ``yyyy-MM-ddTHH``, independent of the session time zone."""
    return F.substring(F.translate(msg.message_time(ts, "+00:00"), " ", "T"), 1, 13)


def land_records(stream: DataFrame, out: str, available_now: bool = True, trigger: str | None = None):
    """Land the record stream with one read and one decode per record.

    Every record goes to ``out/records``, partitioned by ``table`` and UTC ``hour`` of the record
    time: decoded records under ``table=landed``, undecodable ones with their status and raw
    bytes under ``table=quarantine``. Spark's file sink commits each micro-batch exactly once.
    """
    decoded = msg.decode(stream.withColumn("_raw", F.col("value")), "_raw")
    ok = F.col("status") == "ok"
    rows = decoded.select(
        "topic", "partition", "offset", "timestamp",
        F.when(ok, F.col("title")).alias("title"),
        F.when(ok, F.col("sentiment_score")).alias("sentiment_score"),
        F.when(ok, F.col("payload_time")).alias("payload_time"),
        F.when(~ok, F.col("status")).alias("status"),
        F.when(~ok, F.col("key")).alias("key"),
        F.when(~ok, F.col("value")).alias("value"),
        F.when(ok, F.lit("landed")).otherwise(F.lit("quarantine")).alias("table"),
        hour_label(F.col("timestamp")).alias("hour"),
    )
    writer = (
        rows.writeStream.format("parquet").partitionBy("table", "hour")
        .option("checkpointLocation", f"{out}/_checkpoints/records").option("path", f"{out}/records")
    )
    return run_stream(writer, available_now, trigger)


def read_landed(spark: SparkSession, out: str) -> DataFrame:
    """The landed table: decoded records (partition ``hour`` kept for pruning by time)."""
    return spark.read.schema(STORED_SCHEMA).parquet(f"{out}/records").where(F.col("table") == "landed")


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """The quarantine table: undecodable records with their status and raw bytes."""
    return spark.read.schema(STORED_SCHEMA).parquet(f"{out}/records").where(F.col("table") == "quarantine").select(
        "topic", "partition", "offset", "timestamp", "status", "key", "value", "hour"
    )


# ---- live sliding mean ------------------------------------------------------------------------

def latest_live(spark: SparkSession, live_dir: str) -> DataFrame:
    """The newest complete version of the live table."""
    newest = newest_version(spark, live_dir, "_SUCCESS")
    return spark.read.schema(LIVE_SCHEMA).parquet(f"{live_dir}/{newest}") if newest else spark.createDataFrame([], LIVE_SCHEMA)


def snapshot_latest_window(spark: SparkSession, live_dir: str, snapshot_dir: str,
                           as_of: str | dt.datetime | None = None) -> str:
    """Write a snapshot of the latest ended window (as of ``as_of``, default now) of the live table."""
    now = as_of or dt.datetime.now(dt.timezone.utc)
    rows = wn.latest_window(latest_live(spark, live_dir), now).select(
        "window_start", "window_end", "title", "avg_score"
    )
    return sn.write_snapshot(rows, snapshot_dir)


def consume_to_memory(stream: DataFrame, name: str, out: str, available_now: bool = True,
                      trigger: str | None = None, length: int = wn.WINDOW_LENGTH,
                      slide: int = wn.WINDOW_SLIDE):
    """The consumer with Spark's memory sink: the live table ``name`` is kept on the driver and
    read with ``spark.table(name)``. Only for small results (few topics, short history); the
    memory sink recovers from its checkpoint in complete mode."""
    sentiment = wn.topic_sentiment(ms.decoded_messages(stream), length, slide)
    writer = (
        sentiment.writeStream.outputMode("complete").format("memory").queryName(name)
        .option("checkpointLocation", f"{out}/_checkpoints/memory")
    )
    return run_stream(writer, available_now, trigger)


def consume(stream: DataFrame, out: str, live_name: str | None = "topic_sentiment",
            available_now: bool = True, trigger: str | None = None,
            snapshot_as_of: str | dt.datetime | None = None,
            length: int = wn.WINDOW_LENGTH, slide: int = wn.WINDOW_SLIDE, keep_versions: int = 10):
    """The consumer job: decode, keep the sliding mean per (window, title) in complete mode.

    Each micro-batch writes the complete result as a new version of ``out/live``, publishes it as
    the global temporary view ``global_temp.<live_name>`` and writes a CSV snapshot of the latest
    ended window to ``out/snapshots``. Of the versions written since the start, the ``keep_versions``
    newest stay, so that readers can finish with an older one.
    """
    records = ms.decoded_messages(stream)
    sentiment = wn.topic_sentiment(records, length, slide)
    live_dir, snap_dir = f"{out}/live", f"{out}/snapshots"
    written: list[str] = []

    def publish(batch: DataFrame, batch_id: int) -> None:
        target = f"{live_dir}/v={batch_id:012d}-{uuid.uuid4().hex[:8]}"
        batch.write.parquet(target)
        session = batch.sparkSession
        if live_name:
            session.read.schema(LIVE_SCHEMA).parquet(target).createOrReplaceGlobalTempView(live_name)
        snapshot_latest_window(session, live_dir, snap_dir, snapshot_as_of)
        written.append(target)
        while len(written) > keep_versions:
            delete(session, written.pop(0))

    writer = (
        sentiment.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{out}/_checkpoints/live")
        .foreachBatch(publish)
    )
    return run_stream(writer, available_now, trigger)


def keep_bursts(stream: DataFrame, out: str, available_now: bool = True, trigger: str | None = None):
    """Keep the bursts of messages on each topic in complete mode: every micro-batch writes all of them as a
    new version of ``out/bursts``. Sessions stay open for late records, which may join two bursts."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(f"{out}/bursts/v={batch_id:012d}-{uuid.uuid4().hex[:8]}")

    found = wn.message_bursts(ms.decoded_messages(stream))
    writer = found.writeStream.outputMode("complete").option("checkpointLocation", f"{out}/_checkpoints/bursts").foreachBatch(publish)
    return run_stream(writer, available_now, trigger)


def read_bursts(spark: SparkSession, out: str) -> DataFrame:
    """The newest complete version of the bursts; no rows if no record has arrived yet."""
    newest = newest_version(spark, f"{out}/bursts", "_SUCCESS")
    return spark.read.schema(BURST_SCHEMA).parquet(f"{out}/bursts/{newest}") if newest else spark.createDataFrame([], BURST_SCHEMA)


def watermarked(stream: DataFrame, out: str, delay: str = "2 minutes", available_now: bool = True,
                trigger: str | None = None, length: int = wn.WINDOW_LENGTH, slide: int = wn.WINDOW_SLIDE):
    """Sliding mean in append mode: a window is written once, when the watermark (latest record
    time minus ``delay``) passes its end, and its state is dropped; later records for it are
    ignored. Results go to ``out/windows`` through the exactly-once file sink."""
    records = ms.decoded_messages(stream).withWatermark("timestamp", delay)
    sentiment = wn.topic_sentiment(records, length, slide)
    writer = (
        sentiment.writeStream.outputMode("append").format("parquet")
        .option("checkpointLocation", f"{out}/_checkpoints/windows").option("path", f"{out}/windows")
    )
    return run_stream(writer, available_now, trigger)


def snapshot_clock(spark: SparkSession, live_dir: str, snapshot_dir: str, out: str,
                   every: str = "10 seconds", as_of: str | dt.datetime | None = None):
    """Publish a snapshot every ``every`` of processing time, whether or not records arrive.

    A one-row-per-second ``rate`` stream is the clock: each micro-batch it triggers writes one
    snapshot of the latest ended window as of that moment, or as of ``as_of``.
    """
    clock = spark.readStream.format("rate").option("rowsPerSecond", 1).load()

    def tick(batch: DataFrame, batch_id: int) -> None:
        snapshot_latest_window(batch.sparkSession, live_dir, snapshot_dir, as_of)

    return (
        clock.writeStream.option("checkpointLocation", f"{out}/_checkpoints/clock")
        .foreachBatch(tick).trigger(processingTime=every).start()
    )
