"""Exact top-k search by inner product over M-trees.

Vectors are dealt to trees of bounded size. A tree is a set of nested pages; each page keeps a
centre, the radius that covers its vectors and the distance to the centre of the page above. An
extra coordinate gives all vectors of a tree one length, so that the nearest vector is the one with
the largest inner product. Every block of queries visits every tree, nearest pages first, and a page
is left out as soon as the triangle inequality shows that it holds nothing better.
"""

from __future__ import annotations

import sys
from heapq import heappop, heappush, nsmallest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendmood.llm.store import keep, read
from trendmood.session import ship_with_functions

ship_with_functions(sys.modules[__name__])

TREE_ROWS = 16_384
PAGE_ROWS = 256  # a page of more vectors is divided
QUERY_ROWS = 2_048  # queries of one block
_ROW_BITS = 20
EXACT = 2.0**42  # scores up to this size fit into one number with a vector's place
PAGE = np.dtype([("centre", "<i4"), ("start", "<i4"), ("stop", "<i4"), ("parent", "<i4"), ("radius", "<f8"), ("to_parent", "<f8")])


def build(vectors: np.ndarray, page_rows: int = PAGE_ROWS, fan: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """The order of the vectors in the tree and its pages (of ``PAGE``), each after the one above.

    A page's vectors are a stretch of that order. ``centre`` is a place in it as well.
    """
    points = _lifted(vectors)
    order, pages = np.arange(len(points)), []
    waiting = [(0, len(points), -1, 0)]
    while waiting:
        start, stop, parent, centre = waiting.pop()
        rows = order[start:stop]
        away = np.linalg.norm(points[rows] - points[centre], axis=1)
        above = np.linalg.norm(points[centre] - points[pages[parent][0]]) if parent >= 0 else 0.0
        pages.append((centre, start, stop, parent, away.max(), above))
        if len(rows) <= page_rows:
            continue
        picked = [int(rows[away.argmax()])]  # centres far from each other
        near = np.linalg.norm(points[rows] - points[picked[0]], axis=1)
        side = np.zeros(len(rows), np.int64)
        while len(picked) < fan and near.max() > 0:
            picked.append(int(rows[near.argmax()]))
            reach = np.linalg.norm(points[rows] - points[picked[-1]], axis=1)
            side[reach < near] = len(picked) - 1
            near = np.minimum(near, reach)
        if len(picked) == 1:
            continue  # equal vectors stay on one page
        sorting = np.argsort(side, kind="stable")
        order[start:stop] = rows[sorting]
        ends = start + np.cumsum(np.bincount(side, minlength=len(picked)))
        waiting += [(int(a), int(b), len(pages) - 1, c) for a, b, c in zip([start, *ends], ends, picked) if b > a]
    place = np.argsort(order)
    return order, np.array([(place[c], *rest) for c, *rest in pages], PAGE)


def _lifted(vectors: np.ndarray) -> np.ndarray:
    """``vectors`` with a coordinate that gives each the length of the longest."""
    squares = (vectors * vectors).sum(1)
    return np.column_stack([vectors, np.sqrt(squares.max() - squares)])


def search(ids: np.ndarray, vectors: np.ndarray, pages: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """``(query, id, score)`` arrays of each query's ``k`` largest inner products in one tree, other
    ids than its own only; of equal scores the smaller ids."""
    rank = np.argsort(np.argsort(ids, kind="stable"))
    by_rank = np.sort(ids)
    none = np.iinfo(np.int64).min
    best = np.full((len(queries), k), none)  # score and rank in one number, the smallest first
    squares = (vectors * vectors).sum(1)
    length = squares.max() + (queries * queries).sum(1)
    centres = vectors[pages["centre"]]
    children: dict[int, list[int]] = {}
    for page, parent in enumerate(pages["parent"].tolist()):
        children.setdefault(parent, []).append(page)

    def distances(page: int, active: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(length[active] - 2 * (queries[active] @ centres[page]), 0))

    def limit(active: np.ndarray) -> np.ndarray:
        """The distance beyond which nothing can enter a query's results; ties stay inside."""
        worst = best[active, 0]
        far = np.sqrt(np.maximum(length[active] - 2.0 * (worst >> _ROW_BITS), 0)) * (1 + 1e-9) + 1e-6
        return np.where(worst == none, np.inf, far)

    everyone = np.arange(len(queries))
    away = distances(0, everyone)
    heap = [(0.0, 0, everyone, away, np.maximum(away - pages["radius"][0], 0))]
    while heap:
        _, page, active, away, least = heappop(heap)
        still = least <= limit(active)
        active, away = active[still], away[still]
        if not len(active):
            continue
        if page in children:
            for child in children[page]:
                radius = pages["radius"][child]
                possible = np.abs(away - pages["to_parent"][child]) - radius <= limit(active)
                near = active[possible]
                if len(near):
                    reach = distances(child, near)
                    bound = np.maximum(reach - radius, 0)
                    heappush(heap, (float(bound.min()), child, near, reach, bound))
            continue
        start, stop = pages["start"][page], pages["stop"][page]
        scores = (queries[active] @ vectors[start:stop].T).astype(np.int64)
        keys = (scores << _ROW_BITS) + (len(ids) - 1 - rank[start:stop])
        keys[query_ids[active][:, None] == ids[start:stop]] = none
        best[active] = np.sort(np.partition(np.column_stack([best[active], keys]), -k, axis=1)[:, -k:], axis=1)
    row, column = np.nonzero(best != none)
    found = best[row, column]
    return query_ids[row], by_rank[len(ids) - 1 - (found & (1 << _ROW_BITS) - 1)], found >> _ROW_BITS


def compare_all(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """The same result for numbers too large for ``search``, from exact products with every vector."""
    whole = lambda matrix: np.array([[int(x) for x in row] for row in matrix.tolist()], object).reshape(matrix.shape)
    products, found = whole(queries) @ whole(vectors).T, []
    for query, scores in zip(query_ids.tolist(), products.tolist()):
        found += [(query, i, score) for score, i in nsmallest(k, ((-score, i) for score, i in zip(scores, ids.tolist()) if i != query))]
    return [q for q, _, _ in found], [i for _, i, _ in found], [-score for _, _, score in found]


def _matrix(rows: list[list[int]]) -> np.ndarray:
    """Rows of numbers as a matrix; shorter ones end with zeros."""
    made = np.zeros((len(rows), max(map(len, rows), default=0)))
    for at, row in enumerate(rows):
        made[at, : len(row)] = row
    return made


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` best vectors.

    Both tables have ``vec_id`` (long) and ``vector`` (array of whole numbers, whose products fit into a
    long). Vectors with products of over 42 bits are compared one by one. A vector never matches a query of its own id; equal rows count once; shorter
    vectors are taken to end with zeros. Rows that are null in either column take no part.
    """
    spark = vectors.sparkSession
    whole = lambda df: df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<bigint>")).where("vec_id is not null and vector is not null").distinct()
    vectors, queries = keep(whole(vectors), "search_vectors"), keep(whole(queries), "search_queries")
    n_trees, n_blocks = -(-vectors.count() // TREE_ROWS), -(-queries.count() // QUERY_ROWS)

    def grow(batches):
        for batch in batches:
            for number, rows in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = rows.values.field("vec_id").to_numpy()
                matrix = _matrix(rows.values.field("vector").to_pylist())
                order, pages = build(matrix)
                yield pa.RecordBatch.from_pydict({
                    "tree": pa.array([number], pa.int32()), "ids": [ids[order].astype("<i8").tobytes()],
                    "vectors": [matrix[order].astype("<f8").tobytes()], "pages": [pages.tobytes()],
                })

    def dealt(df, name, n):
        groups = df.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(max(n, 1))).cast("int").alias(name))
        return groups.agg(F.collect_list(F.struct("vec_id", "vector")).alias("rows"))

    trees = keep(dealt(vectors, "tree", n_trees).repartition(max(n_trees, 1), "tree").mapInArrow(grow, "tree int, ids binary, vectors binary, pages binary"), "search_trees")
    blocks = dealt(queries, "block", n_blocks)

    def visit(batches):
        for batch in batches:
            for at in range(len(batch)):
                ids, flat, pages = (np.frombuffer(batch.column(i)[at].as_buffer(), kind) for i, kind in enumerate(("<i8", "<f8", PAGE)))
                rows = batch.column(3)[at].values
                asked = _matrix(rows.field("vector").to_pylist())
                held = flat.reshape(len(ids), -1)
                width = max(held.shape[1], asked.shape[1])
                held, asked = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (held, asked))
                asking = rows.field("vec_id").to_numpy()
                longest = np.sqrt((held * held).sum(1).max(initial=0) * (asked * asked).sum(1).max(initial=0))
                if longest < EXACT:
                    found = search(ids, held, pages, asking, asked, k)
                else:
                    found = compare_all(ids, held, asking, asked, k)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], names=["query_id", "vec_id", "score"])

    # Each block of the stated queries is sent to each tree.
    visits = trees.select("*", F.explode(F.sequence(F.lit(0), F.lit(max(n_blocks, 1) - 1))).alias("block")).join(blocks, "block")
    spread = visits.select("ids", "vectors", "pages", "rows").repartition(max(n_trees * n_blocks, 1))
    found = spread.mapInArrow(visit, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 vectors most similar to every twentieth embedding, components in steps of 1/64."""
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    vectors = read(spark, base_dir, "embeddings").where(x.isNotNull() & finite).select(
        "vec_id", F.transform(x, lambda v: F.floor(v.cast("double") * 64)).alias("vector")
    )
    return top_k(vectors, vectors.where(F.col("vec_id") % 20 == 0))
