"""Approximate nearest neighbours by randomly rotated one-bit codes.

A vector, less the centre of the data, is rotated at random into a longer
space, and only the signs of its components are kept, packed into bits. With
two numbers per vector (its length, and how well the signs point its way) the
signs give an unbiased estimate of its inner product with any query, and a
bound on the error. Only vectors whose bound allows them among the nearest
are compared in full.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.llm.storage import ship_code, written
from scrubline.llm.vectors import best, in_blocks, matrix, usable

#: Bits per component of the original vector.
BITS = 4

#: Estimates may miss by so many standard errors before a near vector is overlooked.
SPREADS = 4.0

#: Vectors that the centre is fitted on, at most.
CENTRE_ROWS = 10_000

VECTOR_ROWS, QUERY_ROWS = 8192, 4096


@functools.lru_cache(maxsize=4)
def rotation(dim: int) -> np.ndarray:
    """Orthonormal rows that turn ``dim`` components into BITS times as many (a multiple of 8)."""
    size = -(-dim * BITS // 8) * 8
    turned, _ = np.linalg.qr(np.random.default_rng(dim).standard_normal((size, size)))
    return turned[:dim]


def encode(vectors: np.ndarray, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, length from the centre, and cosine between each vector and its signs."""
    away = vectors - centre
    length = np.linalg.norm(away, axis=1)
    turned = away @ rotation(vectors.shape[1])
    cosine = np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1]) / np.where(length > 0, length, 1)
    return np.packbits(turned > 0, axis=1), length, np.where(length > 0, cosine, 1)


def _encoded(centres: dict[int, np.ndarray]):
    """Arrow function: id, dim and vector to the same with code, length and cosine."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim in set(batch.column("dim").to_pylist()):
                rows = pa.Table.from_batches([batch]).filter(pa.compute.equal(batch.column("dim"), dim))
                code, length, cosine = encode(matrix(rows.column("vector")), centres.get(dim, np.zeros(dim)))
                rows = rows.append_column("code", pa.array([c.tobytes() for c in code], pa.binary()))
                rows = rows.append_column("length", pa.array(length)).append_column("cosine", pa.array(cosine))
                yield from rows.to_batches()

    return run


def nearest_of(ids: np.ndarray, vectors: np.ndarray, codes: tuple, query_id: int, query: np.ndarray, centre: np.ndarray, k: int):
    """The ``k`` nearest of one block to one query: ids and exact distances."""
    signs, length, cosine = codes
    away = query - centre
    own = np.linalg.norm(away)
    bits = signs.shape[1]
    estimate = signs @ (away @ rotation(len(query))).astype(np.float32) / np.sqrt(bits) / cosine
    error = SPREADS * own * np.sqrt(np.maximum(1 - cosine**2, 0) / max(bits - 1, 1)) / cosine
    middle = length**2 + own**2 - 2 * length * estimate
    middle[ids == query_id] = np.inf
    lowest = middle - 2 * length * error

    def distance(rows: np.ndarray) -> np.ndarray:
        return np.sqrt(((vectors[rows] - query) ** 2).sum(axis=1))

    first = np.argpartition(middle, k - 1)[:k] if len(middle) > k else np.arange(len(middle))
    first = first[ids[first] != query_id]
    limit = distance(first).max() if len(first) == k else np.inf
    chosen = np.flatnonzero((lowest <= limit**2 * (1 + 1e-9)) & (ids != query_id))
    exact = distance(chosen)
    order = np.lexsort((ids[chosen], exact))[:k]
    return ids[chosen][order], exact[order]


def _searched(centres: dict[int, np.ndarray], k: int):
    """Arrow function of a block of coded vectors and a block of queries: each query's nearest."""

    def run(block: pa.Table, queries: pa.Table) -> pa.Table:
        out = []
        if len(block) and len(queries):
            ids, vectors = block.column("id").to_numpy(), matrix(block.column("vector"))
            packed = np.frombuffer(b"".join(block.column("code").to_pylist()), dtype=np.uint8).reshape(len(block), -1)
            signs = np.unpackbits(packed, axis=1).astype(np.float32) * 2 - 1
            codes = (signs, block.column("length").to_numpy(), block.column("cosine").to_numpy())
            centre = centres.get(vectors.shape[1], np.zeros(vectors.shape[1]))
            for query_id, query in zip(queries.column("id").to_pylist(), matrix(queries.column("vector")), strict=True):
                near, score = nearest_of(ids, vectors, codes, query_id, query, centre, k)
                out.append((np.full(len(near), query_id), near, score))
        columns = [np.concatenate(x) for x in zip(*out, strict=True)] if out else [np.zeros(0)] * 3
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(c).cast(t) for c, t in zip(columns, kinds, strict=True)], names=["query_id", "vec_id", "score"])

    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest of ``vectors`` to each of ``queries`` by Euclidean distance.

    Returns query_id, rank (from 1), vec_id and score, the exact distance.
    Rows with the query's own id are not its neighbours. Vectors that are
    null, empty or all zero, or that hold a null or non-finite component, take
    no part, nor do rows without an id; vectors of different length never
    meet. A query with fewer candidates than ``k`` gets them all.
    """
    ship_code(vectors.sparkSession)

    def prepared(rows: DataFrame) -> DataFrame:
        vector = F.col(vector_col).cast("array<double>")
        there = usable(vector) & F.exists(vector, lambda x: x != 0) & F.col(id_col).isNotNull()
        return rows.where(there).select(F.col(id_col).cast("long").alias("id"), F.size(vector).alias("dim"), vector.alias("vector"))

    source = prepared(vectors)
    sample = source.orderBy(F.xxhash64("id"), "id").limit(CENTRE_ROWS).select("dim", "vector").toPandas()
    centres = {int(dim): np.stack(rows.to_list()).mean(axis=0) for dim, rows in sample.groupby("dim")["vector"]}
    index = written(
        source.mapInArrow(_encoded(centres), "id long, dim int, vector array<double>, code binary, length double, cosine double"),
        "codes",
    )
    found = in_blocks(
        index, prepared(queries), _searched(centres, k), "query_id long, vec_id long, score double", VECTOR_ROWS, QUERY_ROWS
    )
    return best(found, k, highest=False)
