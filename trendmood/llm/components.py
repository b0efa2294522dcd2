"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmood.llm.store import keep


def _stars(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node to the smallest among them and itself.

    ``larger_only`` moves only neighbours above the node; otherwise each node's neighbours below
    it, and the node, move.
    """
    ends = edges
    if larger_only:
        ends = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = ends.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    joined = ends.join(least, "a")
    if larger_only:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )
    return moved.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for every node but the roots.

    ``edges`` has two columns ``a`` and ``b`` of one orderable type, in any order and with
    repeats. Large-star and small-star steps alternate until nothing changes, which takes a
    number of rounds that grows with the logarithm of the graph's size. Each round is written to
    the shared work folder; only a count and a checksum reach the driver.
    """
    def state(df):
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()

    links = keep(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "component_links")
    before, now = None, state(links)
    while now != before:
        links = keep(_stars(_stars(links, True), False), "component_links")
        before, now = now, state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
