"""CSV snapshots of a small result, written for a dashboard to read.

Each snapshot goes to a new folder and is complete once Spark's ``_SUCCESS`` marker exists;
readers take the newest complete folder, so a snapshot being written is never read and an
existing one is never rewritten in place.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from trendmood.sources.fs import complete_versions

SNAPSHOT_SCHEMA = "window_start timestamp, window_end timestamp, title string, avg_score double"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
    # an empty title is written as "" and must read back as an empty string, not as null
    "nullValue": "\u0000",
    "emptyValue": "",
}


def snapshot_name(batch_id: int | None = None) -> str:
    stamp = f"{time.time_ns():020d}"
    return f"snapshot={stamp}" if batch_id is None else f"snapshot={stamp}-{batch_id:012d}"


def write_snapshot(df: DataFrame, base: str, batch_id: int | None = None) -> str:
    """Write ``df`` (a small result: one window of topics) as one CSV file with a header."""
    path = f"{base.rstrip('/')}/{snapshot_name(batch_id)}"
    df.coalesce(1).write.options(**CSV_OPTIONS).csv(path)
    return path


def read_snapshot(spark: SparkSession, base: str, schema: str = SNAPSHOT_SCHEMA) -> DataFrame:
    """Read the newest complete snapshot under ``base`` with an explicit schema."""
    versions = complete_versions(spark, base.rstrip("/"), "_SUCCESS")
    if not versions:
        return spark.createDataFrame([], schema)
    path = f"{base.rstrip('/')}/{versions[0]}"
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true").csv(path)
