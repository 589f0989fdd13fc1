"""Vector searches against a comparison with every vector."""

from __future__ import annotations

import numpy as np
import pytest

import scrubline.llm.ball_tree as ball_tree
import scrubline.llm.rotated_codes as rotated_codes
from scrubline.llm.ball_tree import BallTree, highest_products
from scrubline.llm.rotated_codes import nearest_neighbours

SCHEMA = "vec_id long, embedding array<double>, score string"


def rows_of(vectors: np.ndarray):
    return [(i, v.tolist(), "x") for i, v in enumerate(vectors)]


def ranked(frame) -> dict[int, list[tuple[int, float]]]:
    out: dict = {}
    for r in frame.orderBy("query_id", "rank").collect():
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(out[r["query_id"]])
    return out


def nearest(vectors: np.ndarray, query: int, k: int):
    score = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
    order = [i for i in np.lexsort((np.arange(len(vectors)), score)) if i != query][:k]
    return [(i, score[i]) for i in order]


@pytest.fixture()
def small_blocks(monkeypatch):
    for module in (ball_tree, rotated_codes):
        monkeypatch.setattr(module, "VECTOR_ROWS", 300)
        monkeypatch.setattr(module, "QUERY_ROWS", 20)
    monkeypatch.setattr(ball_tree, "LEAF", 16)


def test_neighbours_equal_the_full_comparison(spark, small_blocks):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((1500, 24)) + 3
    vectors[500:1000] = vectors[7]  # a third of all rows are one vector, so ties go to the smaller id
    table = spark.createDataFrame(rows_of(vectors), SCHEMA)
    found = ranked(nearest_neighbours(table, table.where("vec_id % 25 = 0"), k=10))
    assert found.keys() == set(range(0, 1500, 25))
    right = [{i for i, _ in found[q]} == {i for i, _ in nearest(vectors, q, 10)} for q in found]
    assert np.mean(right) >= 0.9
    for query in (500, 975):
        assert [i for i, _ in found[query]] == [i for i, _ in nearest(vectors, query, 10)]


def test_products_equal_the_full_comparison(spark, small_blocks):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-9, 10, (1200, 6)).astype(float)
    vectors[300:700] = vectors[3]
    table = spark.createDataFrame(rows_of(vectors), SCHEMA)
    found = ranked(highest_products(table, table.where("vec_id % 20 = 0"), k=7))
    for query in range(0, 1200, 20):
        score = vectors @ vectors[query]
        order = [i for i in np.lexsort((np.arange(len(vectors)), -score)) if i != query][:7]
        assert found[query] == [(i, score[i]) for i in order]


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0], ""), (1, None, ""), (2, [], ""), (3, [nan, 1.0], ""), (4, [inf, 1.0], ""), (5, [None, 1.0], "")]
    rows += [(6, [0.0, 0.0], ""), (7, [2.0, 0.0], ""), (None, [1.0, 1.0], ""), (8, [1.0, 2.0, 3.0], ""), (7, [2.0, 0.0], "")]
    table = spark.createDataFrame(rows, SCHEMA)
    near = ranked(nearest_neighbours(table, table.where("vec_id < 7"), k=10))
    assert near == {0: [(7, 1.0), (7, 1.0)]}
    high = ranked(highest_products(table, table.where("vec_id < 7"), k=10))
    assert high == {0: [(7, 2), (7, 2), (6, 0)], 6: [(0, 0), (7, 0), (7, 0)]}
    assert nearest_neighbours(table.limit(0), table).count() == highest_products(table, table.limit(0)).count() == 0


def test_bounds_of_a_ball_hold_for_all_its_vectors():
    rng = np.random.default_rng(3)
    vectors, queries = rng.standard_normal((2000, 8)), rng.standard_normal((50, 8))
    tree = BallTree(vectors)
    bounds = tree.bounds(queries)
    for node, rows in enumerate(tree.rows):
        assert (queries @ vectors[rows].T <= bounds[:, [node]]).all()
    leaves = [rows for rows, children in zip(tree.rows, tree.children, strict=True) if not children]
    assert sorted(np.concatenate(leaves)) == list(range(2000))
