"""Global order without a single-task window.

A running total over a whole table in sort order is usually written as a window with no
partition, which moves every row into one task. Here the table is range-partitioned on the
order column, each partition is numbered locally, and partition offsets come from a table with
one row per partition. Only that small table is ever ordered as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendmood.session import materialize

_PART_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def exclusive_running_sum(df: DataFrame, order_col: str, value_col: str, out_col: str,
                          num_partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over all rows strictly before each row in
    ascending ``order_col`` order. Rows should be distinct in ``order_col``.

    The ranged table is stored once in the shared work folder, so the row numbers (which encode
    the range partition) and the per-partition totals come from the same copy.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(
        df.repartitionByRange(n, order_col)
        .sortWithinPartitions(order_col)
        .withColumn("_rowid", F.monotonically_increasing_id()),
        "ranged",
    ).withColumn("_part", F.shiftright("_rowid", _PART_SHIFT))
    totals = ranged.groupBy("_part").agg(F.sum(value_col).alias("_part_total"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part", F.coalesce(F.sum("_part_total").over(before), F.lit(0)).alias("_offset")
    )
    within_w = Window.partitionBy("_part").orderBy("_rowid").rowsBetween(Window.unboundedPreceding, -1)
    within = F.coalesce(F.sum(value_col).over(within_w), F.lit(0))
    return (
        ranged.withColumn("_within", within)
        .join(F.broadcast(offsets), "_part")
        .withColumn(out_col, F.col("_offset") + F.col("_within"))
        .drop("_rowid", "_part", "_offset", "_within")
    )


def sorted_index(df: DataFrame, order_col: str, out_col: str = "index") -> DataFrame:
    """Number distinct values of ``order_col`` from 0 in ascending order."""
    one = df.select(order_col).withColumn("_one", F.lit(1))
    return exclusive_running_sum(one, order_col, "_one", out_col).select(
        order_col, F.col(out_col).cast("int").alias(out_col)
    )
