"""Comparing a set of query vectors with all vectors, block by block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor empty and all its components are finite numbers."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~broken, F.lit(False))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as rows of doubles."""
    if not len(column):
        return np.zeros((0, 0))
    return pc.list_flatten(column).to_numpy().astype(np.float64).reshape(len(column), -1)


def in_blocks(
    vectors: DataFrame,
    queries: DataFrame,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    vector_rows: int,
    query_rows: int,
) -> DataFrame:
    """``search`` applied to every pair of a block of ``vectors`` and a block of ``queries``.

    Both have columns id and dim (the vector's length); only vectors of equal
    length meet. Blocks hold about the given numbers of rows, so a task's
    memory is bounded whatever the sizes of the two sets.
    """
    vector_blocks = vectors.count() // vector_rows + 1
    query_blocks = queries.count() // query_rows + 1

    def dealt(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_blocks))).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)).cast("array<bigint>"))
        )

    keys = ("dim", "vector_block", "query_block")
    left = dealt(vectors, "vector_block", vector_blocks, "query_block", query_blocks)
    right = dealt(queries, "query_block", query_blocks, "vector_block", vector_blocks)
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, schema)


def best(found: DataFrame, k: int, highest: bool) -> DataFrame:
    """The ``k`` best rows per query over all blocks, with their rank from 1; ties go to the smaller id."""
    score = F.desc("score") if highest else F.asc("score")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(score, "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
