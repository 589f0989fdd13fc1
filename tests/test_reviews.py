"""Review jobs on small tables with results worked out by hand, and laws that hold on the samples."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from scrubline.plans import customers, orders, profiling, reviews
from scrubline.sources.schemas import CUSTOMERS, ORDER_ITEMS, PRODUCTS, SHOP_ORDERS


def at(day: int, second: int = 0) -> dt.datetime:
    return dt.datetime(2025, 3, day, 12, 0, second, tzinfo=dt.timezone.utc)


@pytest.fixture()
def shop(spark, tmp_path):
    """Made-up shop: ids 1 and 2 share an email, id 3 is an alias of it, ids 4 and 5 have no email."""

    def write(name, schema, rows):
        full = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
        spark.createDataFrame(full, schema).write.parquet(str(tmp_path / f"{name}.parquet"))

    people = [(1, "A@h.pl", "2020-01-01"), (2, "a@h.pl ", "2021-01-01"), (3, "a_dup@h.pl", "2022-01-01"), (4, None, "2020-01-01"), (5, "", "2020-01-01")]
    write("customers", CUSTOMERS, [{"customer_id": i, "email": e, "registration_date": d} for i, e, d in people])
    placed = [
        (10, 1, "2025-03-01", "card", at(1)), (11, 2, "01.03.2025", " ", at(1, 7)), (12, 3, "2025-03-02", "card", at(2)),
        (13, 4, "2025-03-01", "card", at(1)), (14, 5, "2025-03-01", "card", at(1)), (15, None, "2025-03-01", "card", at(1)),
        (16, 4, None, "card", at(3)), (17, 4, None, "card", at(3)), (18, 4, "2025-03-01", "card", at(1, 30)),
    ]
    total = Decimal("10.00")
    write("shop_orders", SHOP_ORDERS, [
        {"order_id": o, "customer_id": c, "order_date": d, "payment_method": p, "ingested_at": t, "total_amount": total, "order_status": "Shipped"}
        for o, c, d, p, t in placed
    ])
    lines = [(100, 13, 7, 2, 10), (101, 18, 7, 2, 10), (102, 10, 8, 1, 0), (103, 10, 7, -1, 0), (104, 16, 99, 3, None), (105, 11, 7, 1, 0)]
    write("order_items", ORDER_ITEMS, [
        {"order_item_id": i, "order_id": o, "product_id": p, "quantity": q, "discount_pct": d, "unit_price_at_order": Decimal("9.99"), "ingested_at": at(4)}
        for i, o, p, q, d in lines
    ])
    write("products", PRODUCTS, [{"product_id": 7, "category": " SPORT", "brand": "B"}, {"product_id": 8, "category": "Inne", "brand": None}])
    return str(tmp_path)


def test_one_history_per_person(spark, shop):
    found = {r["order_id"]: (r["customer_id"], r["payment_method"]) for r in reviews.unified_order_history(spark, shop).collect()}
    # 11 repeats 10 on the same day, 18 repeats 13; orders without a customer or a day all stay.
    assert found == {10: (1, "card"), 12: (1, "card"), 13: (4, "card"), 14: (5, "card"), 15: (None, "card"), 16: (4, "card"), 17: (4, "card")}


def test_sold_lines(spark, shop):
    found = {r["order_item_id"]: tuple(r)[3:] for r in reviews.analysis_ready_sales(spark, shop).collect()}
    assert found == {
        100: (4, None, 7, "Sport", "B", 2, Decimal("17.9820")),
        102: (1, None, 8, "Inne", None, 1, Decimal("9.9900")),
        104: (4, None, -1, "Nieznana", "Nieznana", 3, None),
    }


def test_double_submits_beside_the_order_kept(spark, shop):
    found = {tuple(r) for r in reviews.double_submit_review(spark, shop).collect()}
    assert found == {(18, 13, True, True, 30)}


def test_change_log_has_as_many_rows_as_changes(spark, small_dir):
    log = profiling.repair_change_log(spark, small_dir)
    counted = {(r[0], r[1]): r[2] for r in log.groupBy("table_name", "column_name").count().collect()}
    changes = {(r["table_name"], r["column_name"]): r["changed"] for r in profiling.repair_change_counts(spark, small_dir).collect()}
    assert counted == {k: n for k, n in changes.items() if n}
    assert log.where("old_value <=> new_value").count() == 0
    repaired = customers.normalize_emails(spark, small_dir).select("customer_id", "email")
    emails = log.where("column_name = 'email'").select(F.col("row_id").alias("customer_id"), F.col("new_value").alias("email"))
    assert emails.join(repaired, ["customer_id", "email"], "left_anti").count() == 0


def test_channel_rates_add_up(spark, small_dir):
    found = reviews.orders_per_channel_quality(spark, small_dir)
    rows = found.collect()
    assert sum(r["orders"] for r in rows) == spark.read.parquet(f"{small_dir}/shop_orders.parquet").count()
    assert len({(r["channel"], r["month"]) for r in rows}) == len(rows)
    for rate, job in (("missing_payment_rate", orders.unpaid_open_orders), ("late_rate", orders.late_arriving_orders)):
        assert round(sum(r["orders"] * r[rate] for r in rows)) == job(spark, small_dir).count()


def test_every_merged_customer_is_in_the_trail(spark, shop, small_dir):
    found = {tuple(r) for r in reviews.customer_merge_audit_trail(spark, shop).collect()}
    assert found == {(2, "email", 1, 1), (3, "alias", 1, 1)}
    trail = reviews.customer_merge_audit_trail(spark, small_dir)
    assert trail.groupBy("customer_id", "rule").count().where("count > 1").count() == 0
    left = customers.clean_customers(spark, small_dir).select("customer_id")
    gone = spark.read.parquet(f"{small_dir}/customers.parquet").select("customer_id").distinct().join(left, "customer_id", "left_anti")
    assert gone.count() > 0 and gone.join(trail, "customer_id", "left_anti").count() == 0
