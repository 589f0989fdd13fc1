"""The running profile against exact figures, and look-alike spellings against their definition."""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict

import duckdb
import pytest

from scrubline.plans import load_profile, profiling


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_profile_stays_within_its_error(spark, request, folder):
    base = request.getfixturevalue(folder)
    found = load_profile.running_load_profile(spark, base).collect()
    assert len({(r["table_name"], r["column_name"], r["month"]) for r in found}) == len(found) > 0
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    last = max(r["month"] for r in found)
    for r in found:
        if r["month"] not in (last, min(x["month"] for x in found)):
            continue
        column, rows = r["column_name"], f"'{base}/{r['table_name']}.parquet' WHERE date_trunc('month', ingested_at) <= DATE '{r['month']}'"
        n, distinct, missing = con.execute(
            f"SELECT count(*), count(DISTINCT {column}), count(*) FILTER (trim(CAST({column} AS VARCHAR), ' ') = '' OR {column} IS NULL) FROM {rows}"
        ).fetchone()
        assert (r["rows"], r["missing"]) == (n, missing)
        assert abs(r["distinct_estimate"] - distinct) <= 0.05 * distinct
        values = [float(v) for (v,) in con.execute(f"SELECT {column} FROM {rows} AND {column} IS NOT NULL ORDER BY 1").fetchall()] if column in load_profile.MEASURED else []
        if not values:
            assert r["median_estimate"] is None
            continue
        low, high = values.index(r["median_estimate"]) + 1, len(values) - values[::-1].index(r["median_estimate"])
        reach = 0.01 * len(values) + 1
        assert low <= 0.5 * len(values) + reach and high >= 0.5 * len(values) - reach


def test_a_load_is_summarised_once(spark, own_dir):
    orders = load_profile.Tables(spark, own_dir).shop_orders
    none = spark.createDataFrame([], load_profile.SUMMARIES)
    stored = load_profile.summarise_loads(orders, "shop_orders", none)[0].cache()
    assert stored.count() > 0
    assert load_profile.summarise_loads(orders, "shop_orders", stored)[0].isEmpty()
    again = load_profile.summarise_loads(orders, "shop_orders", stored.where("month < '2026-01-01'"))[0]
    assert {r["month"].year for r in again.select("month").distinct().collect()} == {2026}


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_look_alikes_follow_their_definition(spark, request, folder):
    base = request.getfixturevalue(folder)
    expected = set()
    for table, column in (("customers", "city"), ("products", "category")):
        counts = Counter(v for (v,) in duckdb.sql(f"SELECT {column} FROM '{base}/{table}.parquet' WHERE {column} IS NOT NULL").fetchall())
        groups = defaultdict(list)
        for value in counts:
            seen = "".join(c for c in unicodedata.normalize("NFD", value) if c not in "\u200b\u200c\u200d\u2060\ufeff")
            seen = "".join(" " if c == "\t" or unicodedata.category(c) == "Zs" else c for c in seen).strip(" ")
            groups[seen.translate(str.maketrans("АВЕКМНОРСТХаеорсухіј", "ABEKMHOPCTXaeopcyxij"))].append(value)
        for values in groups.values():
            usual = min(values, key=lambda v: (-counts[v], v))
            expected |= {(table, column, v, usual, counts[v]) for v in values if len(values) > 1}
    assert {tuple(r) for r in profiling.look_alike_spellings(spark, base).collect()} == expected and expected
