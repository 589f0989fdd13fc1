"""Tables that follow their loads end like tables that are cleaned in one go."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from scrubline.operators.changes import with_changes
from scrubline.plans import loads, orders, reviews
from scrubline.sources import ranges
from scrubline.sources.ranges import RangedTables
from scrubline.sources.schemas import SHOP_ORDERS
from scrubline.sources.tables import Tables


def same_rows(a, b) -> bool:
    b = b.select(*a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def arrived(table, lo: str | None, hi: str | None):
    t = F.col("ingested_at")
    return table.where((t >= lo if lo else F.lit(True)) & (t < hi if hi else F.lit(True)))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_sales_after_three_loads_equal_one_full_run(spark, request, tmp_path, folder):
    base = request.getfixturevalue(folder)
    t = Tables(spark, base)
    table = loads.SalesTable(spark, str(tmp_path), t.customers, t.products, span=500)
    for lo, hi in [(None, "2025-06-01"), ("2026-07-10", None), ("2025-06-01", "2026-07-10")]:
        before = spark.createDataFrame(table.rows().collect(), table.sales)
        changes = table.apply(f"from {lo}", arrived(t.shop_orders, lo, hi), arrived(t.order_items, lo, hi))
        assert same_rows(table.rows(), with_changes(before, changes, "order_item_id"))
    assert same_rows(table.rows(), reviews.analysis_ready_sales(spark, base))
    assert table.apply("again", t.shop_orders, t.order_items).isEmpty()


def test_a_small_load_rewrites_only_its_ranges(spark, small_dir, tmp_path):
    o = Tables(spark, small_dir).shop_orders
    table = loads.CleanOrders(spark, str(tmp_path), span=100)
    table.apply("all", o)
    one = o.where("customer_id is not null and order_date is not null").orderBy("order_id").limit(1)
    late = one.withColumn("ingested_at", F.lit("2027-01-01").cast("timestamp")).withColumn("order_status", F.lit("Returned"))
    changes = table.apply("one", late).collect()
    assert [(r["change"], r["order_status"]) for r in changes] == [("changed", "Returned")]
    ranges = table.tables.commits().groupBy("load").agg(F.count("range")).collect()
    assert dict(map(tuple, ranges))["one"] == 1 < dict(map(tuple, ranges))["all"]


def test_a_load_that_stops_before_its_commit_leaves_no_trace(spark, small_dir, tmp_path, monkeypatch):
    o = Tables(spark, small_dir).shop_orders
    table = loads.CleanOrders(spark, str(tmp_path))
    table.apply("first", arrived(o, None, "2026-01-01"))
    before = table.rows().count()
    with monkeypatch.context() as m:
        m.setattr(RangedTables, "commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.apply("second", arrived(o, "2026-01-01", None))
    again = loads.CleanOrders(spark, str(tmp_path))
    assert again.rows().count() == before
    again.apply("second", arrived(o, "2026-01-01", None))
    assert same_rows(again.rows(), orders.clean_orders(spark, small_dir))


def test_an_order_comes_back_when_its_twin_turns_out_to_be_another_customers(spark, tmp_path):
    def row(order, customer, second):
        when = dt.datetime(2025, 3, 1, 12, 0, second, tzinfo=dt.timezone.utc)
        values = {"order_id": order, "customer_id": customer, "order_date": "2025-03-01", "ingested_at": when}
        return tuple(values.get(f.name) for f in SHOP_ORDERS.fields)

    def load(*rows):
        return spark.createDataFrame(rows, SHOP_ORDERS)

    # Made-up orders: 11 repeats 10 until order 10 is corrected to another customer; orders without one are twins too.
    table = loads.CleanOrders(spark, str(tmp_path))
    table.apply("a", load(row(10, 1, 0), row(11, 1, 1), row(20, None, 2), row(21, None, 3)))
    assert sorted(r["order_id"] for r in table.rows().collect()) == [10, 20]
    changes = table.apply("b", load(row(10, 2, 5), row(19, None, 5))).collect()
    assert sorted((r["order_id"], r["change"]) for r in changes) == [(10, "changed"), (11, "added"), (19, "added"), (20, "removed")]


def test_jobs_go_on_from_the_stored_table(spark, own_dir):
    first = loads.refresh_sales_after_load(spark, own_dir)
    again = loads.refresh_sales_after_load(spark, own_dir)
    assert same_rows(first, again) and first.inputFiles() == again.inputFiles()
    assert {r["change"] for r in first.select("change").distinct().collect()} <= {"added", "changed", "removed"}
    stored = f"{own_dir}/shop_orders.parquet"
    duckdb.sql(f"CREATE OR REPLACE TEMP TABLE o AS SELECT * FROM '{stored}' WHERE order_id % 2 = 0")
    duckdb.sql(f"COPY o TO '{stored}' (FORMAT parquet)")
    assert loads.refresh_sales_after_load(spark, own_dir).count() < first.count()


def test_a_small_load_writes_only_changed_rows_and_many_parts_become_one(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(ranges, "MANY_PARTS", 2)
    o = Tables(spark, small_dir).shop_orders
    table = loads.CleanOrders(spark, str(tmp_path))
    table.apply("first", arrived(o, None, "2025-06-01"))
    one = arrived(o, "2025-06-01", None).where("customer_id is not null").orderBy("order_id", "ingested_at").limit(1)
    table.apply("one", one)
    assert table.tables.part("orders", "one").count() <= 2 and len(table.tables._parts("orders")) == 2
    table.apply("rest", arrived(o, "2025-06-01", None))
    assert len(table.tables._parts("orders")) == 2
    assert same_rows(table.rows(), orders.clean_orders(spark, small_dir))
