"""Jobs over the stored score-message stream (``score_records``): decoding, encoding, sliding
means, the dashboard's latest window and leaderboard, and audits of the stream itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmood.functions import messages as msg
from trendmood.functions.timefmt import floor_time
from trendmood.operators import records as rc
from trendmood.operators import windows as wn
from trendmood.session import run_dir
from trendmood.sources import messages as ms
from trendmood.sources import snapshots as sn
from trendmood.sources.tables import read_table

# The instant at which the dashboard jobs look at the stored stream (it covers 2025-09-01
# 08:00 to 14:00 UTC); pass ``as_of`` to look at another moment.
AS_OF = "2025-09-01 11:00:35"

RECORD_KEY = ["topic", "partition", "offset"]


def records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "score_records")


def decoded(spark: SparkSession, base_dir: str) -> DataFrame:
    return ms.decoded_messages(records(spark, base_dir))


# ---- decoding and encoding --------------------------------------------------------------------

def message_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Title and score of every decodable message, with the record's coordinates and time."""
    return decoded(spark, base_dir)


def decode_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records counted by decoding outcome, with encoding and default-value counts."""
    d = ms.decode_records(records(spark, base_dir))
    return d.groupBy("status").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(F.col("single_encoded"), 1)).alias("n_single_encoded"),
        F.count(F.when(F.col("title_default"), 1)).alias("n_title_default"),
        F.count(F.when(F.col("score_default"), 1)).alias("n_score_default"),
    )


def message_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded scores encoded back as the producer sends them: key = JSON title, value = the
    payload encoded twice, time = record time on the producer's UTC+8 clock."""
    d = decoded(spark, base_dir)
    return d.select(
        *RECORD_KEY,
        msg.encode_key(F.col("title")).alias("key"),
        msg.encode_value(F.col("title"), msg.message_time(F.col("timestamp")), F.col("sentiment_score")).alias("value"),
    )


def message_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write encoded messages to the message sink, read them back and decode them."""
    d = decoded(spark, base_dir)
    out = run_dir(spark, "messages")
    ms.write_messages(ms.to_records(d, ts=F.col("timestamp")), "parquet", out)
    back = ms.decode_records(ms.read_messages(spark, "parquet", out))
    return back.where(F.col("status") == "ok").select(
        "title", "sentiment_score", F.col("payload_time").alias("time")
    )


# ---- windows ----------------------------------------------------------------------------------

def sliding_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean score and count per topic over every 30 s window sliding by 10 s."""
    return wn.topic_sentiment(decoded(spark, base_dir))


def latest_window(spark: SparkSession, base_dir: str, as_of: str | dt.datetime = AS_OF) -> DataFrame:
    """The most recently ended window as of ``as_of``; only its 30 s of records are read."""
    return wn.latest_window_from_records(decoded(spark, base_dir), as_of)


def current_leaderboard(spark: SparkSession, base_dir: str, as_of: str | dt.datetime = AS_OF) -> DataFrame:
    """Topics ranked by mean score over the latest ended window, with display scores."""
    return wn.leaderboard(latest_window(spark, base_dir, as_of))


def snapshot_roundtrip(spark: SparkSession, base_dir: str, as_of: str | dt.datetime = AS_OF) -> DataFrame:
    """Write the latest window as a CSV snapshot and read the newest complete snapshot back."""
    base = run_dir(spark, "snapshots")
    rows = latest_window(spark, base_dir, as_of).select("window_start", "window_end", "title", "avg_score")
    sn.write_snapshot(rows, base)
    return sn.read_snapshot(spark, base)


def leaderboard_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position of every topic within every sliding window."""
    w = sliding_sentiment(spark, base_dir)
    return w.select("window_end", wn.rank_in_window(w).cast("int").alias("position"), "title", "avg_score")


def topic_score_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic and window, the change of the mean score from the window one slide earlier,
    to flag topics whose sentiment turns."""
    return wn.score_trend(sliding_sentiment(spark, base_dir))


def hourly_topic_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean score and message count per topic per clock hour."""
    return wn.hourly_sentiment(decoded(spark, base_dir))


def sentiment_subtotals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean sentiment and message count by hour and topic, with subtotals per hour, per topic and overall.

    A null hour or title means all of them. Subtotals add up the sums behind the finest rows, so every
    message weighs the same and records are read once.
    """
    hour = floor_time(F.col("timestamp"), 3600).alias("hour_start")
    sums = decoded(spark, base_dir).groupBy(hour, "title").agg(F.sum("sentiment_score").alias("total"), F.count(F.lit(1)).alias("n"))
    return sums.cube("hour_start", "title").agg(F.sum("n").alias("n_records"), F.sum("total").alias("_total")).where("n_records > 0").select(
        "hour_start", "title", "n_records", (F.col("_total") / F.col("n_records")).alias("avg_score"))


# ---- hourly summaries -------------------------------------------------------------------------

def hourly_summaries(records: DataFrame) -> DataFrame:
    """One mergeable row per UTC hour: message count, a sketch of the titles and one of the scores."""
    return records.groupBy(floor_time(F.col("timestamp"), 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_records"), F.hll_sketch_agg("title", F.lit(14)).alias("titles"),
        F.kll_sketch_agg_double("sentiment_score", F.lit(1000)).alias("scores"))


def summarise_ranges(summaries: DataFrame, hours: int = 24) -> DataFrame:
    """Every range of 1 to ``hours`` clock hours whose first and last hour have a summary, from those alone."""
    hour = lambda start, n: start + F.make_interval(hours=n)
    size = F.explode(F.sequence(F.lit(1), F.lit(hours)))
    spans = summaries.select(F.col("hour_start").alias("range_start"), size.alias("_size")).withColumn("_last", hour(F.col("range_start"), F.col("_size") - 1))
    whole = spans.join(summaries.select(F.col("hour_start").alias("_last")), "_last", "left_semi")
    members = whole.select("range_start", "_size", F.explode(F.sequence(F.lit(0), F.col("_size") - 1)).alias("_at"))
    held = members.withColumn("hour_start", hour(F.col("range_start"), F.col("_at"))).join(summaries, "hour_start")
    merged = held.groupBy("range_start", "_size").agg(
        F.sum("n_records").alias("n_records"), F.hll_union_agg("titles").alias("titles"), F.kll_merge_agg_double("scores").alias("scores"))
    return merged.select(
        "range_start", hour(F.col("range_start"), F.col("_size")).alias("range_end"), "n_records", F.hll_sketch_estimate("titles").alias("n_titles"),
        *(F.kll_sketch_get_quantile_double("scores", F.lit(q)).alias(name) for name, q in (("p50", 0.5), ("p90", 0.9))))


def range_summary(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """How many topics were discussed and how scores were spread in any range of hours.

    The hourly summaries are stored at ``path``; ranges are answered from them, without the records.
    """
    path = path or run_dir(spark, "hourly-summaries")
    hourly_summaries(decoded(spark, base_dir)).write.mode("overwrite").parquet(path)
    return summarise_ranges(spark.read.parquet(path))


# ---- audits -----------------------------------------------------------------------------------

def late_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records stamped more than one window length before an earlier-offset record."""
    return rc.late_records(records(spark, base_dir), float(wn.WINDOW_LENGTH))


def retried_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages delivered more than once (same key and value bytes)."""
    return rc.retried_records(records(spark, base_dir))


def title_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles that differ only in case or surrounding white space."""
    return rc.title_variants(decoded(spark, base_dir))


def approx_score_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of the score per topic."""
    return rc.score_quantiles(decoded(spark, base_dir))


# ---- reference SQL ----------------------------------------------------------------------------
# The same results in plain SQL (DuckDB dialect, one view per table), used to test the jobs above.

RETRIED_RECORDS_SQL = """
SELECT key, value, count(*) AS n_copies, min("timestamp") AS first_timestamp,
       max("timestamp") AS last_timestamp,
       min({'p': "partition", 'o': "offset"}).o AS first_offset
FROM score_records
WHERE value IS NOT NULL AND octet_length(value) > 0
GROUP BY key, value
HAVING count(*) >= 2
"""

LATE_RECORDS_SQL = """
WITH prior AS (
    SELECT topic, "partition", "offset", "timestamp",
           max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                  RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_prior
    FROM score_records
)
SELECT topic, "partition", "offset", "timestamp", max_prior,
       (epoch_us(max_prior) - epoch_us("timestamp")) / 1e6 AS lateness_seconds
FROM prior
WHERE max_prior IS NOT NULL AND (epoch_us(max_prior) - epoch_us("timestamp")) / 1e6 > 30
"""
