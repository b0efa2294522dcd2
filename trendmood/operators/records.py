"""Audits of the score-record stream: late arrivals, retries, title variants, quantiles.

Per-partition ordering (late records) is split into offset blocks so that no task ever holds a
whole stream partition, even one that carries a third of all records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendmood.functions.text import strip_ws

OFFSET_BLOCK = 1 << 20  # offsets per block when ordering records within a stream partition


def late_records(records: DataFrame, threshold_seconds: float = 30.0,
                 block: int = OFFSET_BLOCK) -> DataFrame:
    """Records stamped more than ``threshold_seconds`` before the latest earlier-offset record
    of their (topic, partition).

    ``max_prior`` is the running maximum of timestamps over smaller offsets. It is computed per
    block of offsets (a bounded window) and combined with the maximum of all earlier blocks,
    which comes from a small per-block table.
    """
    base = records.select("topic", "partition", "offset", "timestamp").withColumn(
        "_block", F.expr(f"offset div {int(block)}")
    )
    in_block = Window.partitionBy("topic", "partition", "_block").orderBy("offset").rangeBetween(
        Window.unboundedPreceding, -1
    )
    r = base.withColumn("_prior_in_block", F.max("timestamp").over(in_block))
    blocks = base.groupBy("topic", "partition", "_block").agg(F.max("timestamp").alias("_block_max"))
    earlier = Window.partitionBy("topic", "partition").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.select(
        "topic", "partition", "_block", F.max("_block_max").over(earlier).alias("_prior_blocks")
    )
    max_prior = F.greatest("_prior_in_block", "_prior_blocks")
    return (
        r.join(blocks, ["topic", "partition", "_block"], "left")
        .select("topic", "partition", "offset", "timestamp", max_prior.alias("max_prior"))
        .withColumn(
            "lateness_seconds",
            (F.unix_micros("max_prior") - F.unix_micros("timestamp")) / F.lit(1e6),
        )
        .where(F.col("max_prior").isNotNull() & (F.col("lateness_seconds") > threshold_seconds))
    )


def retried_records(records: DataFrame) -> DataFrame:
    """Groups of two or more records with equal key and value bytes (a null key is a group)."""
    return (
        records.where(F.col("value").isNotNull() & (F.length("value") > 0))
        .groupBy("key", "value")
        .agg(
            F.count(F.lit(1)).alias("n_copies"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
            F.min(F.struct("partition", "offset")).alias("_first"),
        )
        .where(F.col("n_copies") >= 2)
        .select("key", "value", "n_copies", "first_timestamp", "last_timestamp",
                F.col("_first.offset").alias("first_offset"))
    )


def normalized_title(title) -> F.Column:
    """Title without surrounding white space, lower-cased; zero-width spaces are kept."""
    return F.lower(strip_ws(title))


def title_variants(decoded: DataFrame) -> DataFrame:
    """Normalised titles shared by two or more distinct exact titles.

    Records are counted per exact title first, so the second grouping sees one row per title.
    """
    per_title = decoded.groupBy("title").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_title.groupBy(normalized_title(F.col("title")).alias("normalized"))
        .agg(
            F.count(F.lit(1)).alias("n_variants"),
            F.sum("_n").alias("n_records"),
            F.array_sort(F.collect_list("title")).alias("variants"),
        )
        .where(F.col("n_variants") >= 2)
    )


def score_quantiles(decoded: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per title: exact record count and approximate median and 90th percentile of the score.

    The sketch's rank error is at most n / ``accuracy``; sketches merge across partitions, so a
    hot title is summarised map-side like any other.
    """
    q = F.percentile_approx("sentiment_score", [0.5, 0.9], accuracy)
    return decoded.groupBy("title").agg(
        F.count(F.lit(1)).alias("n_records"), q.alias("_q")
    ).select("title", "n_records", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
