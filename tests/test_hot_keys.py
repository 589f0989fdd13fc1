"""Operators stay exact when one key holds a third of all rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from scrubline.operators.dedupe import group_min_losers, keep_first, merge_duplicates
from scrubline.operators.graph import connected_components
from scrubline.operators.quantiles import exact_group_quantiles


def _rows(n: int = 30_000):
    # Made-up records: a third share one key (or a NULL key), the rest are spread out.
    rng = random.Random(17)
    out = []
    for i in range(n):
        r = rng.random()
        key = "hot" if r < 1 / 3 else (None if r < 0.4 else f"k{rng.randint(0, 3000)}")
        out.append((i, key, rng.randint(0, 500), float(rng.randint(1, 2000)) / 10))
    return out


def test_hot_key_keep_first_and_group_minimum(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, k string, grp int, v double").repartition(16)
    first = {r["k"]: r["id"] for r in keep_first(df, ["k"], [F.col("v").desc(), F.col("id")]).collect()}
    expect: dict = {}
    for i, k, _, v in rows:
        best = expect.get(k)
        if best is None or (-v, i) < best:
            expect[k] = (-v, i)
    assert first == {k: i for k, (_, i) in expect.items()}
    losers = {r["id"]: r["kept_id"] for r in group_min_losers(df, "id", ["k"]).collect()}
    mins: dict = {}
    for i, k, _, _ in rows:
        mins[k] = min(mins.get(k, i), i)
    assert losers == {i: mins[k] for i, k, _, _ in rows if i != mins[k]}


def test_hot_group_quantiles(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, k string, grp int, v double")
    got = {r["k"]: (r["q1"], r["q3"]) for r in exact_group_quantiles(df, "k", "v", [0.25, 0.75], ["q1", "q3"]).collect()}
    for key in ("hot", None):
        vals = [v for _, k, _, v in rows if k == key]
        assert np.allclose(got[key], (np.percentile(vals, 25), np.percentile(vals, 75)))


def test_hot_key_merge_and_giant_component(spark):
    rows = _rows(9_000)
    parents = spark.createDataFrame([(i, k, v) for i, k, _, v in rows], "id long, k string, v double")
    children = spark.createDataFrame([(10_000_000 + i, i) for i, _, _, _ in rows], "cid long, id long")
    kept, moved, _ = merge_duplicates(parents, children, "id", F.col("k"), [F.col("id").asc()])
    hot_min = min(i for i, k, _, _ in rows if k == "hot")
    hot_ids = {i for i, k, _, _ in rows if k == "hot"}
    remapped = {r["cid"] - 10_000_000: r["id"] for r in moved.collect()}
    assert all(remapped[i] == hot_min for i in hot_ids)
    assert kept.where(F.col("k") == "hot").count() == 1
    nodes = parents.select("id")
    edges = parents.where(F.col("k").isNotNull()).select("id", F.col("k").alias("key"))
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").count().orderBy(F.desc("count")).first()
    assert sizes["component"] == hot_min and sizes["count"] == len(hot_ids)
