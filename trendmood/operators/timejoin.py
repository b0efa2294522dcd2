"""Joins on time within one key: the latest earlier entry of a record, and the interval it falls in.

Both cut time into blocks and join on key and block, so a key that holds a large share of all records
is spread over its blocks, and no pair of rows from different blocks is ever compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendmood.session import materialize

BLOCK = 3600  # seconds


def _block(ts: Column | str, seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("long")


def latest_before(records: DataFrame, entries: DataFrame, key: str, time: str, order: list[Column],
                  out: str = "entry", block: int = BLOCK) -> DataFrame:
    """Add ``out``: the row of ``entries`` (a struct of its columns) with the same ``key`` and the latest ``time``
    that is not after the record's own; null if there is none.

    Both tables have the columns ``key`` and ``time``. Of entries with equal times the last by ``order`` counts.
    """
    rank = F.struct(F.col(time).alias("_time"), *(c.alias(f"_o{i}") for i, c in enumerate(order)))
    found = F.struct(*entries.columns)
    listed = entries.select(F.col(key), F.col(time), F.struct(rank.alias("rank"), found.alias("row")).alias("_entry"))
    none = F.lit(None)
    both = materialize(listed.withColumn("_record", none.cast(records.select(F.struct(*records.columns)).schema[0].dataType)).unionByName(
        records.select(key, time, none.cast(listed.schema["_entry"].dataType).alias("_entry"), F.struct(*records.columns).alias("_record"))
    ).withColumn("_block", _block(time, block)), "time-join")
    # The last entry of each block serves the blocks after it that have none of their own yet.
    ends = both.groupBy(key, "_block").agg(F.max("_entry").alias("_last"))
    earlier = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = ends.select(key, "_block", F.last("_last", ignorenulls=True).over(earlier).alias("_before"))
    # Entries come before records of the same instant, in their own order.
    within = Window.partitionBy(key, "_block").orderBy(F.col(time), F.col("_record").isNotNull(), F.col("_entry.rank"))
    last = F.last("_entry", ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = both.withColumn("_own", last).where("_record is not null")
    return placed.join(before, [key, "_block"], "left").select("_record.*", F.coalesce("_own", "_before")["row"].alias(out))


def within_intervals(records: DataFrame, intervals: DataFrame, key: str, time: str, start: str, end: str,
                     block: int = BLOCK) -> DataFrame:
    """Pairs of a record and an interval of the same ``key`` with ``start`` <= ``time`` < ``end``.

    A null ``end`` means that the interval goes on. The columns of both tables follow, the key once.
    """
    latest = records.agg(F.max(time)).first()[0]
    last = F.least(F.coalesce(F.col(end) - F.expr("INTERVAL 1 MICROSECOND"), F.lit(latest)), F.lit(latest))
    cut = intervals.where(F.col(start) <= F.lit(latest)).withColumn("_block", F.explode(F.sequence(_block(start, block), F.greatest(_block(start, block), _block(last, block)))))
    joined = records.withColumn("_block", _block(time, block)).join(cut, [key, "_block"])
    return joined.where((F.col(time) >= F.col(start)) & (F.col(end).isNull() | (F.col(time) < F.col(end)))).drop("_block")
