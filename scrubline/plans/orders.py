"""Order jobs: date repair, double-submit removal, payment audits, versions.

Orders arrive as loaded rows: an order id may repeat with a newer status,
and a double submit repeats an order under a new id for the same customer
and day. Jobs take ``(spark, base_dir)`` and return a DataFrame; ``*_SQL``
constants give the same result in plain SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.functions.dates import (
    iso_text_of_store_day,
    is_iso_shaped,
    parse_store_day,
    utc_day,
    utc_midnight_micros,
)
from scrubline.functions.text import is_missing
from scrubline.operators.dedupe import group_min_losers, keep_first, latest_versions
from scrubline.operators.integrity import delete_by_keys
from scrubline.operators.profile import duplicate_groups
from scrubline.operators.repair import blank_to_null
from scrubline.plans import retail
from scrubline.sources.storage import job_folder, materialize
from scrubline.sources.tables import Tables

# Readable order day in DuckDB, for the SQL statements below.
_DAY_SQL = """CASE
  WHEN regexp_matches(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z') THEN try_strptime(order_date, '%Y-%m-%d')::DATE
  WHEN regexp_matches(order_date, '^[0-9]{2}\\.[0-9]{2}\\.[0-9]{4}\\z') THEN try_strptime(order_date, '%d.%m.%Y')::DATE
  WHEN regexp_matches(order_date, '^[0-9]{2}/[0-9]{2}/[0-9]{4}\\z') THEN try_strptime(order_date, '%d/%m/%Y')::DATE
END"""


def order_date_audit_sample(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """Up to ``n`` orders whose date text is not ISO-shaped, lowest order ids first."""
    o = Tables(spark, base_dir).shop_orders
    bad = o.where(F.col("order_date").isNotNull() & ~is_iso_shaped("order_date"))
    return bad.orderBy("order_id", "order_date", "ingested_at").limit(n).select("order_id", "order_date")


ORDER_DATE_AUDIT_SAMPLE_SQL = """
SELECT order_id, order_date FROM shop_orders
WHERE order_date IS NOT NULL AND NOT regexp_matches(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z')
ORDER BY order_id, order_date, ingested_at LIMIT 20
"""


def normalize_order_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day-first order dates rewritten as ISO text, with the real date beside them."""
    o = Tables(spark, base_dir).shop_orders
    return o.select("order_id", iso_text_of_store_day("order_date").alias("order_date"), parse_store_day("order_date").alias("order_day"))


NORMALIZE_ORDER_DATES_SQL = f"""
SELECT order_id, CASE WHEN ({_DAY_SQL}) IS NOT NULL THEN strftime(({_DAY_SQL}), '%Y-%m-%d') ELSE order_date END AS order_date,
  ({_DAY_SQL}) AS order_day
FROM shop_orders
"""


def repeated_customer_day_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """(customer, order date text) groups holding more than one order row."""
    o = Tables(spark, base_dir).shop_orders
    return duplicate_groups(
        o, {"customer_id": F.col("customer_id"), "order_date": F.col("order_date")}, {"order_ids": F.col("order_id")}
    )


REPEATED_CUSTOMER_DAY_ORDERS_SQL = """
SELECT customer_id, order_date, count(*) AS row_count, count(DISTINCT order_id) AS order_ids
FROM shop_orders GROUP BY customer_id, order_date HAVING count(*) > 1
"""


def double_submits(orders: DataFrame) -> DataFrame:
    """Order ids that are the lowest of none of their (customer, date text) groups."""
    return group_min_losers(orders, "order_id", ["customer_id", "order_date"]).select(
        "order_id", F.col("kept_id").alias("kept_order_id")
    )


def dedupe_orders_cascade(spark: SparkSession, base_dir: str) -> DataFrame:
    """Removed double-submit order ids with the kept id and the number of lines removed.

    Writes the orders without the removed ids and the lines without their lines.
    """
    t = Tables(spark, base_dir)
    orders, items = t.shop_orders, t.order_items
    folder = job_folder(spark, "dedupe_orders_cascade", base_dir)
    removed = materialize(double_submits(orders), f"{folder}/removed_order_ids")
    materialize(delete_by_keys(orders, "order_id", removed), f"{folder}/orders")
    materialize(delete_by_keys(items, "order_id", removed), f"{folder}/order_items")
    lines = items.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.count(F.lit(1)).alias("lines_removed"))
    return removed.join(lines, "order_id", "left").select(
        "order_id", "kept_order_id", F.coalesce(F.col("lines_removed"), F.lit(0)).cast("bigint").alias("lines_removed")
    )


_REMOVED_ORDERS_SQL = """
g AS (SELECT customer_id, order_date, min(order_id) AS kept FROM shop_orders GROUP BY customer_id, order_date),
rm AS (SELECT o.order_id, min(g.kept) AS kept_order_id FROM shop_orders o JOIN g
         ON o.customer_id IS NOT DISTINCT FROM g.customer_id AND o.order_date IS NOT DISTINCT FROM g.order_date
       WHERE o.order_id NOT IN (SELECT kept FROM g WHERE kept IS NOT NULL) GROUP BY o.order_id)"""

DEDUPE_ORDERS_CASCADE_SQL = f"""
WITH {_REMOVED_ORDERS_SQL}
SELECT rm.order_id, rm.kept_order_id,
  (SELECT count(*) FROM order_items i WHERE i.order_id = rm.order_id) AS lines_removed
FROM rm
"""


def missing_payment_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders without a payment method, counted per stored status."""
    o = Tables(spark, base_dir).shop_orders
    return o.where(is_missing("payment_method")).groupBy("order_status").agg(F.count(F.lit(1)).alias("missing_payments"))


MISSING_PAYMENT_BY_STATUS_SQL = """
SELECT order_status, count(*) AS missing_payments FROM shop_orders
WHERE payment_method IS NULL OR trim(payment_method, ' ') = '' GROUP BY order_status
"""


def unpaid_open_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders without a payment method whose status is set and is not exactly Cancelled."""
    o = Tables(spark, base_dir).shop_orders
    s = F.col("order_status")
    return o.where(is_missing("payment_method") & s.isNotNull() & (s != F.lit(retail.CANCELLED))).select(
        "order_id", "order_status", "payment_method"
    )


UNPAID_OPEN_ORDERS_SQL = """
SELECT order_id, order_status, payment_method FROM shop_orders
WHERE (payment_method IS NULL OR trim(payment_method, ' ') = '') AND order_status IS NOT NULL AND order_status <> 'Cancelled'
"""


def non_positive_order_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count of orders with a zero or negative total, and of NULL totals."""
    o = Tables(spark, base_dir).shop_orders
    t = F.col("total_amount")
    return o.agg(
        F.count_if(F.coalesce(t <= 0, F.lit(False))).alias("violations"), F.count_if(t.isNull()).alias("null_totals")
    )


NON_POSITIVE_ORDER_TOTALS_SQL = """
SELECT count(*) FILTER (WHERE total_amount <= 0) AS violations, count(*) FILTER (WHERE total_amount IS NULL) AS null_totals
FROM shop_orders
"""


def repeat_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers (NULL included) with more than one order row."""
    o = Tables(spark, base_dir).shop_orders
    return duplicate_groups(o, {"customer_id": F.col("customer_id")}, {"distinct_orders": F.col("order_id")}).withColumnRenamed(
        "row_count", "order_rows"
    )


REPEAT_CUSTOMERS_SQL = """
SELECT customer_id, count(*) AS order_rows, count(DISTINCT order_id) AS distinct_orders
FROM shop_orders GROUP BY customer_id HAVING count(*) > 1
"""


def merge_latest(current: DataFrame, batch: DataFrame, key: str = "order_id") -> DataFrame:
    """Upsert ``batch`` into ``current``: per key, the latest version of either.

    Order-independent and idempotent: merging batches in any order or split,
    or merging one twice, gives the same table.
    """
    return latest_versions(current.unionByName(batch), key)


def latest_order_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current-orders table: the latest loaded version of every order id.

    The table starts empty and takes the loaded rows as one batch; a load
    that follows is merged into the result with :func:`merge_latest`. Every
    run writes a new version of the table.
    """
    o = Tables(spark, base_dir).shop_orders
    folder = job_folder(spark, "latest_order_versions", base_dir)
    return materialize(merge_latest(o.limit(0), o), f"{folder}/current_orders")


LATEST_ORDER_VERSIONS_SQL = """
SELECT order_id, customer_id, order_date, order_status, payment_method, shipping_cost, total_amount, marketing_channel, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC, order_id, customer_id NULLS FIRST,
  order_date NULLS FIRST, order_status NULLS FIRST, payment_method NULLS FIRST, shipping_cost NULLS FIRST,
  total_amount NULLS FIRST, marketing_channel NULLS FIRST) AS rn FROM shop_orders) WHERE rn = 1
"""


def late_arriving_orders(spark: SparkSession, base_dir: str, days: int = 3) -> DataFrame:
    """Orders that arrived on or after the start of the (days+1)-th day after their order date."""
    o = Tables(spark, base_dir).shop_orders
    day = parse_store_day("order_date")
    dated = o.select("order_id", day.alias("order_day"), "ingested_at")
    late = dated.where(
        F.col("order_day").isNotNull() & (F.unix_micros("ingested_at") >= utc_midnight_micros("order_day", days + 1))
    )
    return late.select("order_id", "order_day", "ingested_at", F.datediff(utc_day("ingested_at"), F.col("order_day")).alias("delay_days"))


LATE_ARRIVING_ORDERS_SQL = f"""
WITH d AS (SELECT order_id, ({_DAY_SQL}) AS order_day, ingested_at,
  CAST(floor(epoch_us(ingested_at) / 86400000000) AS BIGINT) AS ingest_day FROM shop_orders)
SELECT order_id, order_day, ingested_at, CAST(ingest_day - (order_day - DATE '1970-01-01') AS INTEGER) AS delay_days
FROM d WHERE order_day IS NOT NULL AND epoch_us(ingested_at) >= ((order_day - DATE '1970-01-01') + 4) * 86400000000
"""

# ------------------------------------------------------------------ pipeline step

CLEAN_ORDER_COLUMNS = [
    "order_id",
    "customer_id",
    "order_date",
    "order_status",
    "payment_method",
    "shipping_cost",
    "total_amount",
    "marketing_channel",
]


def removed_orders(orders: DataFrame, kept: DataFrame) -> DataFrame:
    """Ids of ``orders`` that no row of ``kept`` has."""
    return orders.select("order_id").join(kept.select("order_id"), "order_id", "left_anti").distinct()


def clean_order_tables(orders: DataFrame, work: str | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Latest version per id, double submits dropped, blank payments NULL, dates parsed.

    Returns (clean orders, removed double-submit ids, quarantined rows with
    unreadable dates, whole and as stored). With ``work``, the latest versions are written there
    once, since all three outputs build on them.
    """
    current = latest_versions(orders, "order_id")
    if work is not None:
        current = materialize(current, f"{work}/latest_orders")
    kept = keep_first(current, ["customer_id", "order_date"], [F.col("order_id").asc_nulls_last()])
    removed = removed_orders(current, kept)
    day = parse_store_day("order_date")
    clean = {"order_date": day, "payment_method": blank_to_null("payment_method")}
    parsed = kept.select(*[clean.get(c, F.col(c)).alias(c) for c in CLEAN_ORDER_COLUMNS])
    quarantine = kept.where(F.col("order_date").isNotNull() & day.isNull()).withColumn("reason", F.lit("unreadable_order_date"))
    return parsed, removed, quarantine


def clean_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned orders; also writes the removed double-submit ids and the date quarantine."""
    o = Tables(spark, base_dir).shop_orders
    folder = job_folder(spark, "clean_orders", base_dir)
    clean, removed, quarantine = clean_order_tables(o, f"{folder}/work")
    materialize(removed, f"{folder}/removed_order_ids")
    materialize(quarantine, f"{folder}/quarantine")
    return materialize(clean, f"{folder}/orders")


CLEAN_ORDERS_SQL = f"""
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC, order_id, customer_id NULLS FIRST,
    order_date NULLS FIRST, order_status NULLS FIRST, payment_method NULLS FIRST, shipping_cost NULLS FIRST,
    total_amount NULLS FIRST, marketing_channel NULLS FIRST) AS rn FROM shop_orders) WHERE rn = 1),
k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, order_date ORDER BY order_id) AS rk FROM cur) WHERE rk = 1)
SELECT order_id, customer_id, ({_DAY_SQL}) AS order_date, order_status,
  CASE WHEN trim(payment_method, ' ') <> '' THEN payment_method END AS payment_method,
  shipping_cost, total_amount, marketing_channel
FROM k
"""
