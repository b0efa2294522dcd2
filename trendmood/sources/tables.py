"""Explicit schemas and readers for the service's stored tables.

Every table is read with a fixed schema, so a producer that adds or retypes a column fails
loudly here instead of silently changing results downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendmood.sources.fs import is_folder

SCHEMAS: dict[str, str] = {
    # one row per line of a stop-word file
    "stopword_lines": "line string",
    # segmentation dictionary
    "lexicon": "word string, freq long, tag string",
    # one row per line of a labelled corpus file: id,label,text
    "train_lines": "line string",
    "test_lines": "line string",
    # stored hot-list pages, one per crawl sweep
    "hot_pages": "page_id long, sweep_id long, url string, status int, fetched_at timestamp, html string",
    # stored search-result pages, one per topic searched in a sweep
    "search_pages": "page_id long, sweep_id long, url string, status int, fetched_at timestamp, html string",
    # the score-message stream in the shape a Kafka source delivers it
    "score_records": (
        "key binary, value binary, topic string, partition int, offset long, "
        "timestamp timestamp, timestampType int"
    ),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def stream_table(spark: SparkSession, reader, path: str, file_name: str | None) -> DataFrame:
    """Load ``path`` as a stream of files. With ``file_name`` only that table in ``path`` is read, stored as
    one file or as a folder of files."""
    if file_name and is_folder(spark, f"{path.rstrip('/')}/{file_name}"):
        return reader.load(f"{path.rstrip('/')}/{file_name}")
    return (reader.option("pathGlobFilter", file_name) if file_name else reader).load(path)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    Large tables already arrive in many file splits and are left alone; a small table stored
    as one or two row groups would otherwise run its per-row work (regular expressions, JSON,
    HTML) in one or two tasks.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, base_dir: str, name: str, spread_out: bool = True) -> DataFrame:
    """Read one stored table from ``base_dir`` with its fixed schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
    return spread(df) if spread_out else df
