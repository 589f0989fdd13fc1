"""Operators against brute-force Python versions on small generated inputs."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from scrubline.operators import bursts, integrity
from scrubline.operators.audit import Rule, audit_rows, count_rules
from scrubline.operators.dedupe import group_min_losers, keep_first, latest_versions, survivor_map
from scrubline.operators.graph import connected_components
from scrubline.operators.integrity import chained_map, insert_if_absent, orphans, reassign_orphans, remap_foreign_key
from scrubline.operators.quantiles import approx_group_quantiles, exact_group_quantiles, iqr_outliers
from scrubline.operators.sequence import assign_sequence_ids
from scrubline.plans.orders import merge_latest
from scrubline.sources.files import read_csv, write_csv
from scrubline.sources.schemas import RETURNS, SHOP_ORDERS


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_null_predicates_break_no_rule(spark):
    df = spark.createDataFrame([(1, None), (2, -1), (3, 4)], "id int, q int")
    out = audit_rows(df, ["id"], [Rule("neg", F.col("q") < 0), Rule("null", F.col("q").isNull())])
    assert sorted(map(tuple, out.collect())) == [(1, "null"), (2, "neg")]
    counts = dict(map(tuple, count_rules(df, [Rule("neg", F.col("q") < 0), Rule("null", F.col("q").isNull())]).collect()))
    assert counts == {"neg": 1, "null": 1}


def test_exact_quartiles_interpolate(spark):
    df = spark.createDataFrame([("a", Decimal(v)) for v in (1, 2, 3, 10)] + [("b", None), (None, Decimal(5))], "g string, v decimal(12,2)")
    got = {r["g"]: (r["q1"], r["q3"], r["n"]) for r in exact_group_quantiles(df, "g", "v", [0.25, 0.75], ["q1", "q3"]).collect()}
    assert got == {"a": (1.75, 4.75, 4), None: (5.0, 5.0, 1)}


def test_exact_quartiles_match_numpy_on_random_groups(spark):
    rng = random.Random(7)
    rows = [(rng.choice("abc"), float(rng.choice([rng.randint(0, 50), rng.randint(0, 5) * 10]))) for _ in range(500)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: (r["q1"], r["q3"]) for r in exact_group_quantiles(df, "g", "v", [0.25, 0.75], ["q1", "q3"]).collect()}
    for g in "abc":
        vals = [v for k, v in rows if k == g]
        assert np.isclose(got[g][0], np.percentile(vals, 25)) and np.isclose(got[g][1], np.percentile(vals, 75))
    approx = {r["g"]: (r["q1"], r["n"]) for r in approx_group_quantiles(df, "g", "v", [0.25, 0.75], ["q1", "q3"]).collect()}
    for g in "abc":
        vals = sorted(v for k, v in rows if k == g)
        q1, n = approx[g]
        ranks = [i + 1 for i, v in enumerate(vals) if v == q1]
        assert n == len(vals) and any(abs(r - 0.25 * n) <= 0.01 * n + 1 for r in ranks)


def test_iqr_outliers_skip_fences_and_null_groups(spark):
    rows = [(i, "a", Decimal(v)) for i, v in enumerate([1, 2, 3, 10, 12.625, 100])] + [(9, None, Decimal(1000))]
    df = spark.createDataFrame(rows, "id int, g string, v decimal(12,2)")
    q = exact_group_quantiles(df, "g", "v", [0.25, 0.75], ["q1", "q3"])
    out = sorted(r["id"] for r in iqr_outliers(df, "g", "v", q).collect())
    # q1 = 2.25 and q3 = 11.96875 for group a, so the upper fence is 26.546875.
    assert out == [5]


def test_dense_ids_follow_key_order(spark):
    rng = random.Random(3)
    keys = rng.sample(range(1, 10**9), 3000) + [None]
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k long, payload int")
    out = assign_sequence_ids(df, "k", "seq", start=101, partitions=16).collect()
    ordered = sorted(out, key=lambda r: (r["k"] is None, r["k"] or 0))
    assert [r["seq"] for r in ordered] == list(range(101, 101 + len(keys)))


@pytest.mark.parametrize("slice_seconds", [3600, 7])
def test_bursts_hold_across_slices(spark, monkeypatch, slice_seconds):
    monkeypatch.setattr(bursts, "SLICE", slice_seconds)
    rng = random.Random(8)
    rows = [(rng.choice([1, 1, 1, 2, None]), rng.randint(0, 4000), i) for i in range(900)]
    df = spark.createDataFrame(rows, "k long, s long, i long").withColumn("t", F.timestamp_seconds("s"))
    found = {r["i"]: r["burst"] for r in bursts.number_bursts(df, ["k"], "t", ["i"], gap=10).collect()}
    last, number = {}, {}
    for k, s, i in sorted(rows, key=lambda r: r[1:]):
        number[k] = number.get(k, 0) + (k not in last or s - last[k] > 10)
        last[k] = s
        assert found[i] == number[k]


def test_keep_first_groups_nulls_and_breaks_ties(spark):
    df = spark.createDataFrame([(None, 3), (None, 1), ("x", 2), ("x", 2), ("y", 5)], "k string, v int")
    out = list(map(tuple, keep_first(df, ["k"], [F.col("v").asc()]).collect()))
    assert len(out) == 3 and set(out) == {(None, 1), ("x", 2), ("y", 5)}


def test_survivor_map_skips_null_group_and_keeps_smallest_target(spark):
    rows = [(1, "a", "2024-01-02"), (2, "a", "2024-01-01"), (3, "a", None), (4, None, "2020-01-01"), (5, None, "2021-01-01"), (2, "b", "2023-01-01"), (6, "b", "2022-01-01")]
    df = spark.createDataFrame(rows, "id long, g string, reg string")
    m = survivor_map(df, "id", "g", [F.col("reg").asc_nulls_last(), F.col("id").asc()])
    got = {r["old_id"]: r["new_id"] for r in m.collect()}
    assert got == {1: 2, 3: 2, 2: 6}


def test_group_min_losers_matches_brute_force(spark):
    rng = random.Random(11)
    rows = [(rng.randint(1, 200), rng.choice([None, 1, 2, 3]), rng.choice([None, "d1", "d2"])) for _ in range(400)]
    df = spark.createDataFrame(rows, "id long, c int, d string")
    got = {r["id"]: r["kept_id"] for r in group_min_losers(df, "id", ["c", "d"]).collect()}
    groups: dict = {}
    for i, c, d in rows:
        groups.setdefault((c, d), set()).add(i)
    expect: dict = {}
    for ids in groups.values():
        low = min(ids)
        for i in ids - {low}:
            expect[i] = min(expect.get(i, low), low)
    # An id that is the lowest of any group stays.
    assert got == {i: low for i, low in expect.items() if all(i != min(ids) for ids in groups.values())}


def test_remap_and_delete_keep_row_count_and_nulls(spark):
    child = spark.createDataFrame([(1, 10), (2, 11), (3, None), (4, 12)], "id int, fk long")
    m = spark.createDataFrame([(10, 20), (12, 20)], "old_id long, new_id long")
    out = sorted(map(tuple, remap_foreign_key(child, "fk", m).collect()), key=lambda r: r[0])
    assert out == [(1, 20), (2, 11), (3, None), (4, 20)]
    parent = spark.createDataFrame([(20,)], "pk long")
    lost = sorted(r["id"] for r in orphans(child, "fk", parent, "pk").collect())
    assert lost == [1, 2, 3, 4]
    fixed = sorted(map(tuple, reassign_orphans(child, "fk", parent, "pk", -1).collect()))
    assert fixed == [(1, -1), (2, -1), (3, -1), (4, -1)]


def test_insert_if_absent_adds_once(spark):
    df = spark.createDataFrame([(1, "a")], "k long, v string")
    row = spark.createDataFrame([(-1, "p")], "k long, v string")
    once = insert_if_absent(df, row, "k")
    twice = insert_if_absent(once, row, "k")
    assert sorted(map(tuple, twice.collect())) == [(-1, "p"), (1, "a")]


def test_components_match_union_find(spark):
    rng = random.Random(5)
    ids = list(range(1, 301))
    edges = [(rng.choice(ids), f"k{rng.randint(1, 260)}") for _ in range(350)]
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key: dict = {}
    for i, k in edges:
        by_key.setdefault(k, []).append(i)
    for members in by_key.values():
        for a, b in zip(members, members[1:]):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comp_min: dict = {}
    for i in ids:
        comp_min.setdefault(find(i), []).append(i)
    expect = {i: min(comp_min[find(i)]) for i in ids}
    nodes = spark.createDataFrame([(i,) for i in ids], "id long")
    e = spark.createDataFrame(edges, "id long, key string")
    got = {r["id"]: r["component"] for r in connected_components(nodes, e).collect()}
    assert got == expect


def test_one_map_does_what_two_do_in_turn(spark):
    first = spark.createDataFrame([(1, 2, "a"), (3, 4, "b"), (5, 6, "c")], "old long, new long, why string")
    second = spark.createDataFrame([(2, 9), (3, 8), (7, 1)], "alias long, original long")
    children = spark.createDataFrame([(n,) for n in [*range(1, 10), None]], "fk long")
    in_turn = remap_foreign_key(remap_foreign_key(children, "fk", first, "old", "new"), "fk", second, "alias", "original")
    at_once = remap_foreign_key(children, "fk", chained_map(first, second))
    assert sorted(map(str, at_once.collect())) == sorted(map(str, in_turn.collect()))
    assert sorted(map(tuple, chained_map(first, second).collect())) == [(1, 9), (2, 9), (3, 4), (5, 6), (7, 1)]


def test_latest_version_merge_is_order_independent(spark):
    ts = [dt.datetime(2025, 1, 1, h) for h in range(4)]
    rows = [
        (1, 10, "2025-01-01", "Pending", None, Decimal("9.99"), Decimal("10.00"), "direct", ts[0]),
        (1, 10, "2025-01-01", "Shipped", None, Decimal("9.99"), Decimal("10.00"), "direct", ts[2]),
        (1, 10, "2025-01-01", "Delivered", None, Decimal("9.99"), Decimal("10.00"), "direct", ts[1]),
        (2, 11, "2025-01-02", "Pending", "card", Decimal("0.00"), Decimal("5.00"), None, ts[3]),
        (2, 11, "2025-01-02", "Cancelled", "card", Decimal("0.00"), Decimal("5.00"), None, ts[3]),
    ]
    batches = [spark.createDataFrame([r], SHOP_ORDERS) for r in rows]
    empty = spark.createDataFrame([], SHOP_ORDERS)
    results = []
    for order in ([0, 1, 2, 3, 4], [4, 2, 0, 3, 1], [1, 1, 3, 0, 4, 2]):
        cur = empty
        for i in order:
            cur = merge_latest(cur, batches[i])
        results.append(sorted(map(tuple, cur.collect())))
    assert results[0] == results[1] == results[2]
    assert {r[0]: r[3] for r in results[0]} == {1: "Shipped", 2: "Cancelled"}
    assert sorted(map(tuple, latest_versions(spark.createDataFrame(rows, SHOP_ORDERS), "order_id").collect())) == results[0]


def test_csv_round_trip_keeps_values(spark, tmp_path):
    rows = [(1, 200, 1, dt.date(2026, 8, 19)), (2, None, 3, None)]
    df = spark.createDataFrame(rows, RETURNS)
    write_csv(df, str(tmp_path / "r"))
    back = read_csv(spark, str(tmp_path / "r"), RETURNS)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == rows
    text = "".join(p.read_text() for p in sorted((tmp_path / "r").glob("part-*.csv")))
    assert text.splitlines()[0] == "return_id,order_item_id,quantity_returned,return_date"
    assert "2026-08-19" in text
    strings = spark.createDataFrame([(" a ",), ("",), (None,)], "s string")
    write_csv(strings, str(tmp_path / "s"))
    got = [r[0] for r in read_csv(spark, str(tmp_path / "s"), strings.schema).collect()]
    assert sorted(got, key=str) == sorted([" a ", "", None], key=str)


def test_rows_of_keys_split_a_table_exactly(spark, monkeypatch):
    # With a single word of marks most keys share a bit, so the exact join has to decide.
    monkeypatch.setattr(integrity, "MARK_WORDS", 1)
    table = spark.range(500).selectExpr("nullif(id % 100, 7) AS k", "id").repartition(3)
    wanted = spark.createDataFrame([(3,), (3,), (50,), (7,), (None,), (1000,)], "k long")
    found, rest = (integrity.rows_of_keys(table, "k", wanted, others=o).collect() for o in (False, True))
    assert sorted(r["id"] for r in found) == sorted(i for i in range(500) if i % 100 in (3, 50))
    assert sorted(r["id"] for r in found + rest) == list(range(500))
