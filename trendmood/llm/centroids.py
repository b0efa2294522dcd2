"""Cluster vectors around centroids, finding each vector's nearest one by Orchard's search.

Every centroid has a list of the others, nearest first. A vector starts at one centroid and goes down
its list; as soon as a closer centroid turns up, it goes on with that one's list, past the ones it
has seen. The search ends at a centroid more than twice as far from the current one as the vector
is, since nothing beyond can be closer. All arithmetic is on whole numbers and exact.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmood.llm.store import keep, read
from trendmood.session import ship_with_functions

ship_with_functions(sys.modules[__name__])

ROWS = 4_096  # vectors that a task searches together
LARGEST = 2**63 - 1


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each point and the squared distance; of equally near ones the first."""
    most = max((int(np.abs(m).max(initial=0)) for m in (points, centroids)), default=0)
    if 16 * points.shape[1] * most**2 > LARGEST:  # whole numbers of any size, at the speed of Python
        points, centroids = points.astype(object), centroids.astype(object)
    apart = np.stack([((centroids - one) ** 2).sum(1) for one in centroids])
    lists = np.argsort(apart, axis=1, kind="stable")
    apart = np.take_along_axis(apart, lists, 1)

    cluster = np.zeros(len(points), np.int64)
    distance = ((points - centroids[0]) ** 2).sum(1)
    seen = np.zeros((len(points), len(centroids)), bool)
    seen[:, 0] = True
    place, active = np.zeros(len(points), np.int64), np.arange(len(points))
    while len(active := active[place[active] < len(centroids)]):
        active = active[apart[cluster[active], place[active]] <= 4 * distance[active]]
        other = lists[cluster[active], place[active]]
        place[active] += 1
        new = ~seen[active, other]
        rows, other = active[new], other[new]
        seen[rows, other] = True
        reach = ((points[rows] - centroids[other]) ** 2).sum(1)
        closer = (reach < distance[rows]) | ((reach == distance[rows]) & (other < cluster[rows]))
        rows = rows[closer]
        cluster[rows], distance[rows], place[rows] = other[closer], reach[closer], 0
    return cluster, distance


def _searched(batches, centroids: np.ndarray):
    """``(batch, points, cluster, distance)`` for a bounded number of rows at a time."""
    for whole in batches:
        for at in range(0, len(whole), ROWS):
            batch = whole.slice(at, ROWS)
            points = batch.column(1).flatten().to_numpy().reshape(len(batch), -1)
            yield batch, points, *nearest(points, centroids)


def _totals(vectors: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, list[int]]]:
    """For each centroid that is the nearest of some vectors: their number and componentwise sum."""

    def run(batches):
        count = np.zeros(len(centroids), np.int64)
        total = np.zeros(centroids.shape, object)
        for _, points, cluster, _ in _searched(batches, centroids):
            order = np.argsort(cluster, kind="stable")
            present, first = np.unique(cluster[order], return_index=True)
            wide = points if np.abs(points).max(initial=0) < LARGEST // ROWS else points.astype(object)
            total[present] += np.add.reduceat(wide[order], first)
            count += np.bincount(cluster, minlength=len(centroids))
        found = np.flatnonzero(count)
        yield pa.RecordBatch.from_pydict({
            "cluster": pa.array(np.repeat(found, centroids.shape[1])), "place": pa.array(np.tile(np.arange(centroids.shape[1]), len(found))),
            "n": pa.array(np.repeat(count[found], centroids.shape[1])), "total": pa.array(list(map(str, total[found].ravel())), pa.string()),
        })

    rows = vectors.mapInArrow(run, "cluster long, place long, n long, total string")
    sums = rows.groupBy("cluster", "place").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    made: dict[int, tuple[int, list[int]]] = {}
    for row in sums.orderBy("cluster", "place").collect():  # one row per component of a centroid
        made.setdefault(row.cluster, (row.n, []))[1].append(int(row.total))
    return made


def cluster(vectors: DataFrame, k: int, rounds: int, order: Column) -> tuple[DataFrame, list[list[int]]]:
    """``vec_id``, ``cluster`` and ``distance`` (squared) of every vector, and the final centroids.

    ``vectors`` has ``vec_id`` and ``vector`` (whole numbers, as many in each row). The ``k`` first
    vectors by ``order`` are the first centroids, all vectors if there are fewer. Each round moves every
    centroid to the mean of its vectors, rounded down; one without vectors stays. Repeated rows count
    each time, and a vector whose distance does not fit into a long has a null there.
    """
    vectors = keep(vectors.select("vec_id", "vector"), "cluster_vectors")
    centroids = np.array([row.vector for row in vectors.orderBy(order, "vector").limit(k).collect()], np.int64)
    if not len(centroids):
        return vectors.select("vec_id", F.lit(None).cast("int").alias("cluster"), F.lit(None).cast("long").alias("distance")), []
    for _ in range(rounds):
        for number, (n, total) in _totals(vectors, centroids).items():
            centroids[number] = [part // n for part in total]

    def run(batches):
        for batch, _, cluster, distance in _searched(batches, centroids):
            known = distance if distance.dtype != object else [d if d <= LARGEST else None for d in distance]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster, pa.int32()), pa.array(known, pa.int64())], names=["vec_id", "cluster", "distance"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return keep(vectors.mapInArrow(run, f"vec_id {kind}, cluster int, distance long"), "clustered"), centroids.tolist()


def whole_vectors(table: DataFrame, column: str, size: int, steps: int) -> DataFrame:
    """``vec_id`` and ``vector``: ``column`` in whole steps of 1/``steps``, rounded down.

    Left out are vectors of another size and those with a component that is null, not finite or
    beyond 2^40, whose steps a long may not hold.
    """
    x = F.col(column)
    usable = F.coalesce(F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < 2.0**40)), F.lit(False))
    return table.where((F.size(x) == size) & usable).select("vec_id", F.transform(x, lambda v: F.floor(v.cast("double") * steps)).alias("vector"))


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group all embeddings of 64 components around 40 centroids: cluster and squared distance of each,
    how tight its cluster and the whole grouping are, and a digest of its centroid."""
    vectors = whole_vectors(read(spark, base_dir, "embeddings"), "embedding", 64, 256)
    name = F.coalesce(F.col("vec_id").cast("string"), F.lit(""))
    found, centroids = cluster(vectors, 40, 5, F.sha2(F.concat(F.lit("2:"), name).cast("binary"), 256))
    tight = {row.cluster: row.inertia or 0 for row in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()}
    inertia = int(sum(tight.values()))
    fits = lambda value: int(value) if value <= LARGEST else None
    rows = [(number, fits(tight.get(number, 0)), fits(inertia), ",".join(map(str, one))) for number, one in enumerate(centroids)]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, _centroid string")
    return found.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(F.col("_centroid").cast("binary"), 256).alias("centroid_sha256"))
