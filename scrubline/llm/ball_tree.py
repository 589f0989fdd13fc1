"""Exact search for the highest inner products, by branch and bound over ball trees.

Each block of vectors is a tree of balls, split in two at the vectors that lie
farthest apart. No vector of a ball can have a higher inner product with a
query than the ball's centre plus its radius times the query's length. Queries
visit balls from the highest bound on and stop at their current k-th score.
That score is shared between blocks: a first block gives every query a score
that it surely reaches, and all blocks start from there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.llm.storage import ship_code, written
from scrubline.llm.vectors import best, in_blocks, matrix, usable

#: Vectors in a ball that is not split further, at most.
LEAF = 256

VECTOR_ROWS, QUERY_ROWS = 8192, 4096


class BallTree:
    """Balls over the rows of a matrix: ``centre``, ``radius``, ``children`` (or none) and ``rows`` of each."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.centre, self.radius, self.children, self.rows = [], [], [], []
        self._add(np.arange(len(vectors)))
        self.centre, self.radius = np.array(self.centre), np.array(self.radius)

    def _add(self, rows: np.ndarray) -> int:
        own = self.vectors[rows]
        centre = own.mean(axis=0)
        away = np.linalg.norm(own - centre, axis=1)
        node = len(self.rows)
        self.centre.append(centre)
        self.radius.append(away.max())
        self.children.append(())
        self.rows.append(rows)
        if len(rows) > LEAF and away.max() > 0:
            one = own[away.argmax()]
            other = own[np.linalg.norm(own - one, axis=1).argmax()]
            # Halves of equal size keep the tree shallow whatever the data.
            order = np.argsort(own @ (other - one), kind="stable")
            half = len(rows) // 2
            self.children[node] = (self._add(rows[order[:half]]), self._add(rows[order[half:]]))
        return node

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Highest inner product possible for each query and ball, with room for rounding."""
        length = np.linalg.norm(queries, axis=1)[:, None]
        high = queries @ self.centre.T + length * self.radius
        return high + 1e-9 * (1 + np.abs(high))


def highest(tree: BallTree, ids: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, reached: np.ndarray, k: int):
    """Rows (query, vector, score) with each query's ``k`` highest scores that are at least ``reached``."""
    bounds = tree.bounds(queries)
    scores = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    limit = reached.astype(np.float64).copy()
    waiting: list[tuple[int, np.ndarray]] = [(0, np.arange(len(queries)))]
    while waiting:
        # The ball that promises most to the queries that still wait there comes next.
        promise = [bounds[asking, node].max(initial=-np.inf) for node, asking in waiting]
        node, asking = waiting.pop(int(np.argmax(promise)))
        asking = asking[bounds[asking, node] >= limit[asking]]
        if not len(asking):
            continue
        if tree.children[node]:
            waiting += [(child, asking) for child in tree.children[node]]
            continue
        rows = tree.rows[node]
        products = queries[asking] @ tree.vectors[rows].T
        products[query_ids[asking][:, None] == ids[rows]] = -np.inf
        products[products < limit[asking][:, None]] = -np.inf
        all_scores = np.hstack([scores[asking], products])
        all_ids = np.hstack([found[asking], np.broadcast_to(ids[rows], products.shape)])
        order = np.lexsort((all_ids, -all_scores))[:, :k]
        scores[asking] = np.take_along_axis(all_scores, order, axis=1)
        found[asking] = np.take_along_axis(all_ids, order, axis=1)
        limit[asking] = np.maximum(limit[asking], scores[asking, -1])
    query, place = np.nonzero(scores > -np.inf)
    return query_ids[query], found[query, place], scores[query, place]


def _searched(k: int):
    """Arrow function of a block of vectors and a block of queries: each query's highest scores."""

    def run(block: pa.Table, queries: pa.Table) -> pa.Table:
        columns = [np.zeros(0)] * 3
        if len(block) and len(queries):
            reached = queries.column("reached").to_numpy()
            columns = highest(
                BallTree(matrix(block.column("vector"))),
                block.column("id").to_numpy(),
                queries.column("id").to_numpy(),
                matrix(queries.column("vector")),
                np.where(np.isnan(reached), -np.inf, reached),
                k,
            )
        return pa.table([pa.array(c).cast(pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    return run


def highest_products(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` of ``vectors`` with the highest inner product with each of ``queries``.

    Components are whole numbers, and scores are exact while they stay below
    2**53. Returns query_id, rank (from 1), vec_id and score; ties go to the
    smaller id. Rows with the query's own id are left out. Vectors that are
    null or empty, or hold a null or non-finite component, take no part, nor
    do rows without an id; vectors of different length never meet. A query
    with fewer candidates than ``k`` gets them all.
    """
    ship_code(vectors.sparkSession)

    def prepared(rows: DataFrame) -> DataFrame:
        vector = F.col(vector_col).cast("array<double>")
        return rows.where(usable(vector) & F.col(id_col).isNotNull()).select(
            F.col(id_col).cast("long").alias("id"), F.size(vector).alias("dim"), vector.alias("vector")
        )

    source, asked = written(prepared(vectors), "vectors"), written(prepared(queries), "queries")
    schema = "query_id long, vec_id long, score long"
    first = source.orderBy(F.xxhash64("id"), "id").limit(VECTOR_ROWS)
    start = in_blocks(first, asked.withColumn("reached", F.lit(None).cast("double")), _searched(k), schema, VECTOR_ROWS, QUERY_ROWS)
    reached = best(start, k, highest=True).where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("reached"))
    asked = written(asked.join(reached.dropDuplicates(["id"]), "id", "left"), "queries")
    return best(in_blocks(source, asked, _searched(k), schema, VECTOR_ROWS, QUERY_ROWS), k, highest=True)
