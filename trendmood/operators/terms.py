"""Term arrays of documents: stop-word removal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmood.session import materialize


def remove_stopwords(df: DataFrame, terms_col: str, words: DataFrame, out_col: str = "terms",
                     removed_col: str | None = None) -> DataFrame:
    """Drop every term equal to a stop word (exact match), keeping order and other repeats.

    Terms leave through an anti join, which Spark broadcasts or shuffles by the measured size of
    the stop-word table, and those left are regrouped per row in their original order.
    """
    before = F.col(terms_col)
    # both sides of the join below must see the same row ids, so they come from one stored copy
    keyed = materialize(df.withColumn("_rid", F.monotonically_increasing_id()), "stopword-rows")
    exploded = keyed.select("_rid", F.posexplode(before).alias("_pos", "_term"))
    kept = exploded.join(words.select(F.col("word").alias("_term")), "_term", "left_anti")
    regrouped = kept.groupBy("_rid").agg(F.array_sort(F.collect_list(F.struct("_pos", "_term"))).alias("_kept"))
    out = keyed.join(regrouped, "_rid", "left").withColumn(
        "_after", F.coalesce(F.transform("_kept", lambda s: s["_term"]), F.array().cast("array<string>"))
    ).drop("_rid", "_kept")
    if removed_col:
        out = out.withColumn(removed_col, (F.size(before) - F.size("_after")).cast("int"))
    return out.withColumn(out_col, F.col("_after")).drop("_after")
