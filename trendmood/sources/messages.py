"""Message sources and sinks in the shape a Kafka source delivers records.

``read_messages``/``write_messages`` take a format and options: ``kafka`` uses Spark's Kafka
connector (servers, ``subscribe``/``subscribePattern``/``assign`` and ``topic`` as options);
any file format (parquet by default) stores the same record columns in a folder, which is how
stored streams are replayed and how tests exercise the sink without a broker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmood.functions import messages as msg
from trendmood.sources.tables import SCHEMAS

RECORD_SCHEMA = SCHEMAS["score_records"]
DEFAULT_TOPIC = "topic_scores"
DEFAULT_PARTITIONS = 12


def decode_records(records: DataFrame, keep: tuple[str, ...] = ("topic", "partition", "offset", "timestamp")) -> DataFrame:
    """Records (``keep`` columns) with their decoded payload columns, see
    ``functions.messages.decode``."""
    return msg.decode(records.select(*keep, "value"), "value").drop("value")


def decoded_messages(records: DataFrame) -> DataFrame:
    """Decodable records as ``topic, partition, offset, timestamp, title, sentiment_score``."""
    return (
        decode_records(records)
        .where(F.col("status") == "ok")
        .select("topic", "partition", "offset", "timestamp", "title", "sentiment_score")
    )


def to_records(scored: DataFrame, title: str = "title", score: str = "sentiment_score",
               ts: Column | None = None, topic: str = DEFAULT_TOPIC,
               partitions: int = DEFAULT_PARTITIONS, constant_key: str | None = None) -> DataFrame:
    """Encode scored rows as records: key is the JSON title (or a constant key), value the payload
    encoded twice, partition a hash of the key so one title stays in one partition."""
    ts = ts if ts is not None else F.current_timestamp()
    key = msg.encode_key(F.lit(constant_key) if constant_key is not None else F.col(title))
    value = msg.encode_value(F.col(title), msg.message_time(ts), F.col(score))
    return scored.select(
        key.alias("key"), value.alias("value"), F.lit(topic).alias("topic"),
        F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int").alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        ts.cast("timestamp").alias("timestamp"), F.lit(0).alias("timestampType"),
    )


def write_messages(records: DataFrame, fmt: str = "parquet", path: str | None = None, **options) -> None:
    """Write records to a message sink (a Kafka topic or a folder of files)."""
    if fmt == "kafka":
        records.select("key", "value", "topic").write.format("kafka").options(**options).save()
        return
    records.write.mode(options.pop("mode", "append")).format(fmt).options(**options).save(path)


def read_messages(spark: SparkSession, fmt: str = "parquet", path: str | None = None,
                  stream: bool = False, **options) -> DataFrame:
    """Read records from a message source with the fixed record schema."""
    reader = spark.readStream if stream else spark.read
    if fmt == "kafka":
        return reader.format("kafka").options(**options).load()
    return reader.schema(RECORD_SCHEMA).format(fmt).options(**options).load(path)
