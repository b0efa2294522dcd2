"""Sliding and tumbling means of sentiment per topic, latest-window selection and rankings.

Windows are epoch-aligned and half-open on the record time, as Spark's ``window`` function
defines them, so the same code serves a batch table and a stream. Aggregation is partial on
every partition before the shuffle on (window, title), which absorbs a topic that carries a
large share of the records.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendmood.functions.timefmt import display_score, floor_instant

WINDOW_LENGTH = 30  # seconds
WINDOW_SLIDE = 10  # seconds


def topic_sentiment(records: DataFrame, length: int = WINDOW_LENGTH, slide: int = WINDOW_SLIDE,
                    ts_col: str = "timestamp", title_col: str = "title",
                    score_col: str = "sentiment_score") -> DataFrame:
    """Mean score and record count per (window, title)."""
    w = F.window(ts_col, f"{length} seconds", f"{slide} seconds")
    return (
        records.groupBy(w.alias("window"), F.col(title_col).alias("title"))
        .agg(F.avg(score_col).alias("avg_score"), F.count(F.lit(1)).alias("n_records"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "title", "avg_score", "n_records",
        )
    )


def message_bursts(records: DataFrame, pause: int = WINDOW_LENGTH) -> DataFrame:
    """Bursts of messages per title: a message at most ``pause`` seconds after the one before it goes on with its burst."""
    burst = F.session_window("timestamp", f"{pause} seconds")  # a record exactly at the end still joins
    return records.groupBy(burst, "title").agg(
        F.min("timestamp").alias("burst_start"), F.max("timestamp").alias("burst_end"), F.count(F.lit(1)).alias("n_records"),
        F.avg("sentiment_score").alias("avg_score"),
    ).select("title", "burst_start", "burst_end", "n_records", "avg_score")


def latest_window_bounds(as_of: str | dt.datetime, length: int = WINDOW_LENGTH,
                         slide: int = WINDOW_SLIDE) -> tuple[dt.datetime, dt.datetime]:
    """The last window that has ended at ``as_of``: its end is ``as_of`` floored to the slide."""
    end = floor_instant(as_of, slide)
    return end - dt.timedelta(seconds=length), end


def latest_window(windowed: DataFrame, as_of: str | dt.datetime, length: int = WINDOW_LENGTH,
                  slide: int = WINDOW_SLIDE) -> DataFrame:
    """Rows of a windowed result whose window ends at ``as_of`` floored to the slide."""
    _, end = latest_window_bounds(as_of, length, slide)
    return windowed.where(F.col("window_end") == F.lit(end))


def latest_window_from_records(records: DataFrame, as_of: str | dt.datetime,
                               length: int = WINDOW_LENGTH, slide: int = WINDOW_SLIDE,
                               ts_col: str = "timestamp", title_col: str = "title",
                               score_col: str = "sentiment_score") -> DataFrame:
    """The latest ended window computed from records directly.

    Only records inside the window's time range are read (the range filter reaches the scan),
    instead of aggregating every window and discarding all but one.
    """
    start, end = latest_window_bounds(as_of, length, slide)
    ts = F.col(ts_col)
    return (
        records.where((ts >= F.lit(start)) & (ts < F.lit(end)))
        .groupBy(F.col(title_col).alias("title"))
        .agg(F.avg(score_col).alias("avg_score"), F.count(F.lit(1)).alias("n_records"))
        .select(
            F.lit(start).alias("window_start"), F.lit(end).alias("window_end"),
            "title", "avg_score", "n_records",
        )
    )


def rank_in_window(windowed: DataFrame) -> Column:
    """Position of each title within its window: mean descending, then title ascending."""
    w = Window.partitionBy("window_end").orderBy(F.col("avg_score").desc(), F.col("title").asc())
    return F.row_number().over(w)


def leaderboard(windowed: DataFrame) -> DataFrame:
    """Ranked chart series of one or more windows, with display scores."""
    return windowed.select(
        rank_in_window(windowed).cast("int").alias("position"),
        "title", "avg_score", display_score(F.col("avg_score")).alias("score_text"),
        "window_start", "window_end",
    )


def hourly_sentiment(records: DataFrame, ts_col: str = "timestamp", title_col: str = "title",
                     score_col: str = "sentiment_score") -> DataFrame:
    """Mean score and record count per topic per clock hour (a tumbling window)."""
    return (
        records.groupBy(F.window(ts_col, "1 hour").alias("w"), F.col(title_col).alias("title"))
        .agg(F.count(F.lit(1)).alias("n_records"), F.avg(score_col).alias("avg_score"))
        .select(F.col("w.start").alias("hour_start"), "title", "n_records", "avg_score")
    )


def score_trend(windowed: DataFrame, slide: int = WINDOW_SLIDE) -> DataFrame:
    """Change of each topic's mean from the window that ended one slide earlier.

    Every mean is emitted for its own window end and for the next one, and one aggregation brings the
    two together, so the windows are computed once and a topic present in many of them stays spread.
    ``prev_avg_score`` and ``delta`` are null when the topic had no records in that window.
    """
    none = F.lit(None)
    own = F.struct("window_end", "avg_score", "n_records", none.cast("double").alias("prev_avg_score"))
    following = F.struct(
        (F.col("window_end") + F.expr(f"INTERVAL {int(slide)} SECONDS")).alias("window_end"),
        none.cast("double").alias("avg_score"), none.cast("long").alias("n_records"),
        F.col("avg_score").alias("prev_avg_score"),
    )
    paired = windowed.select("title", F.inline(F.array(own, following))).groupBy("window_end", "title").agg(
        *(F.max(c).alias(c) for c in ("avg_score", "n_records", "prev_avg_score")))
    return paired.where("n_records is not null").withColumn("delta", F.col("avg_score") - F.col("prev_avg_score"))
