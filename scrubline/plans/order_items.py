"""Order-line jobs: line profiles and audits, returns, orphan repair.

Lines arrive as loaded rows: a line id may be loaded twice or re-sent with
another quantity, a negative quantity marks returned units, and lines may
point at unknown orders or products. Jobs take ``(spark, base_dir)``;
``*_SQL`` constants give the same result in plain SQL over the raw tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.operators.audit import audit_rows
from scrubline.operators.dedupe import latest_versions
from scrubline.operators.integrity import delete_by_keys, orphans, reassign_orphans
from scrubline.operators.profile import duplicate_groups
from scrubline.operators.sequence import assign_sequence_ids
from scrubline.plans import retail
from scrubline.plans.orders import clean_order_tables, double_submits
from scrubline.sources.schemas import RETURNS
from scrubline.sources.storage import job_folder, materialize
from scrubline.sources.tables import Tables


def lines_per_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line rows per non-NULL order id."""
    i = Tables(spark, base_dir).order_items
    return i.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.count(F.lit(1)).alias("line_count"))


LINES_PER_ORDER_SQL = "SELECT order_id, count(*) AS line_count FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id"


def lines_per_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line rows and summed units per non-NULL product id."""
    i = Tables(spark, base_dir).order_items
    return (
        i.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("line_count"), F.sum(F.col("quantity").cast("bigint")).alias("units"))
    )


LINES_PER_PRODUCT_SQL = """
SELECT product_id, count(*) AS line_count, CAST(sum(quantity) AS BIGINT) AS units
FROM order_items WHERE product_id IS NOT NULL GROUP BY product_id
"""


def repeated_order_product_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """(order, product) pairs carried by more than one line row."""
    i = Tables(spark, base_dir).order_items
    base = i.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
    return duplicate_groups(
        base, {"order_id": F.col("order_id"), "product_id": F.col("product_id")}, {"line_ids": F.col("order_item_id")}
    )


REPEATED_ORDER_PRODUCT_PAIRS_SQL = """
SELECT order_id, product_id, count(*) AS row_count, count(DISTINCT order_item_id) AS line_ids
FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY order_id, product_id HAVING count(*) > 1
"""


def quantity_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines whose quantity is NULL, zero or negative."""
    i = Tables(spark, base_dir).order_items
    return audit_rows(i, ["order_item_id", "quantity"], retail.quantity_rules())


QUANTITY_AUDIT_SQL = """
SELECT order_item_id, quantity, 'null' AS rule FROM order_items WHERE quantity IS NULL
UNION ALL SELECT order_item_id, quantity, 'non_positive' FROM order_items WHERE quantity <= 0
UNION ALL SELECT order_item_id, quantity, 'negative' FROM order_items WHERE quantity < 0
"""


def line_price_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines with a NULL or non-positive price, or a zero price not fully discounted."""
    i = Tables(spark, base_dir).order_items
    return audit_rows(i, ["order_item_id", "unit_price_at_order", "discount_pct"], retail.line_price_rules())


LINE_PRICE_AUDIT_SQL = """
SELECT order_item_id, unit_price_at_order, discount_pct, 'null_price' AS rule FROM order_items WHERE unit_price_at_order IS NULL
UNION ALL SELECT order_item_id, unit_price_at_order, discount_pct, 'non_positive_price' FROM order_items WHERE unit_price_at_order <= 0
UNION ALL SELECT order_item_id, unit_price_at_order, discount_pct, 'zero_price_partial_discount' FROM order_items
  WHERE unit_price_at_order = 0 AND discount_pct < 100
"""


def orphan_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines whose product or order reference is NULL or points at nothing."""
    t = Tables(spark, base_dir)
    i = t.order_items.select("order_item_id", "order_id", "product_id")
    no_product = orphans(i, "product_id", t.products, "product_id").withColumn("rule", F.lit("unknown_product"))
    no_order = orphans(i, "order_id", t.shop_orders, "order_id").withColumn("rule", F.lit("unknown_order"))
    return no_product.unionByName(no_order)


ORPHAN_ORDER_LINES_SQL = """
SELECT order_item_id, order_id, product_id, 'unknown_product' AS rule FROM order_items i
  WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
UNION ALL SELECT order_item_id, order_id, product_id, 'unknown_order' FROM order_items i
  WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
"""


def with_placeholder_product(products: DataFrame) -> DataFrame:
    """Products plus the placeholder row -1 when no row has that id."""
    from scrubline.operators.integrity import insert_if_absent

    placeholder = retail.placeholder_product(products.sparkSession, products.schema)
    return insert_if_absent(products, placeholder, "product_id")


def reassign_orphan_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines with a NULL or unknown product pointed at placeholder product -1.

    Writes the products with the placeholder and the reassigned lines.
    """
    t = Tables(spark, base_dir)
    products = t.products
    folder = job_folder(spark, "reassign_orphan_lines", base_dir)
    materialize(with_placeholder_product(products), f"{folder}/products")
    lines = reassign_orphans(t.order_items, "product_id", products, "product_id", retail.PLACEHOLDER_PRODUCT["product_id"])
    return materialize(lines, f"{folder}/order_items").select("order_item_id", "product_id")


REASSIGN_ORPHAN_LINES_SQL = """
SELECT order_item_id, CASE WHEN EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
  THEN product_id ELSE -1 END AS product_id FROM order_items i
"""


def latest_lines(items: DataFrame) -> DataFrame:
    """One row per line id: the latest arrival, ties to the smallest row."""
    return latest_versions(items, "order_item_id")


def order_line_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line accounted for as kept, returned, or removed with a double submit."""
    t = Tables(spark, base_dir)
    lines = latest_lines(t.order_items).select("order_id", "quantity")
    removed = double_submits(t.shop_orders).select(F.col("order_id").alias("_rm"), F.lit(True).alias("_gone"))
    flagged = lines.join(removed, lines["order_id"] == removed["_rm"], "left")
    gone = F.coalesce(F.col("_gone"), F.lit(False))
    ret = ~gone & F.coalesce(F.col("quantity") < 0, F.lit(False))
    return flagged.agg(
        F.count(F.lit(1)).alias("lines_in"),
        F.count_if(~gone & ~ret).alias("kept"),
        F.count_if(ret).alias("returned"),
        F.count_if(gone).alias("cascade_removed"),
    )


def returns_of(lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Return records (no id yet) of deduplicated lines with a negative quantity."""
    return lines.where(F.col("quantity") < 0).select(
        "order_item_id", F.abs(F.col("quantity")).cast("int").alias("quantity_returned"), F.lit(as_of).alias("return_date")
    )


def numbered_returns(returns: DataFrame, start: int = 1) -> DataFrame:
    """Dense return ids from ``start`` in ascending line id.

    Numbering reads its rows several times, so they are written once before.
    """
    returns = materialize(returns, job_folder(returns.sparkSession, "returns_to_number"))
    numbered = assign_sequence_ids(returns, "order_item_id", "return_id", start)
    return numbered.select("return_id", "order_item_id", "quantity_returned", "return_date")


def extract_return_table(items: DataFrame, as_of: dt.date = retail.AS_OF, latest: DataFrame | None = None) -> DataFrame:
    """Returns of the latest line versions with dense ids (``latest`` may be precomputed)."""
    return numbered_returns(returns_of(latest if latest is not None else latest_lines(items), as_of))


def extract_returns(spark: SparkSession, base_dir: str, as_of: dt.date = retail.AS_OF) -> DataFrame:
    """Returns of this run with dense ids; written under the job folder."""
    items = Tables(spark, base_dir).order_items
    folder = job_folder(spark, "extract_returns", base_dir, as_of)
    return materialize(extract_return_table(items, as_of), f"{folder}/returns")


EXTRACT_RETURNS_SQL = """
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY ingested_at DESC, order_item_id,
  order_id NULLS FIRST, product_id NULLS FIRST, quantity NULLS FIRST, unit_price_at_order NULLS FIRST,
  discount_pct NULLS FIRST) AS rn FROM order_items) WHERE rn = 1 AND quantity < 0)
SELECT row_number() OVER (ORDER BY order_item_id) AS return_id, order_item_id,
  CAST(abs(quantity) AS INTEGER) AS quantity_returned, DATE '2026-08-19' AS return_date FROM l
"""


def append_returns(spark: SparkSession, base_dir: str, as_of: dt.date = retail.AS_OF) -> DataFrame:
    """Earlier returns plus this run's new ones, numbered after the earlier maximum.

    Every call works on the tables as they are and writes the combined table
    as a new version, published only after the write; a rerun after a stop
    gives the same ids, so no return is added twice and no id is reused.
    """
    t = Tables(spark, base_dir)
    prior = t.prior_returns
    fresh = returns_of(latest_lines(t.order_items), as_of)
    fresh = fresh.join(prior.select(F.col("order_item_id").alias("_seen")), F.col("order_item_id") == F.col("_seen"), "left_anti")
    top = prior.agg(F.max("return_id")).first()[0] or 0
    combined = prior.select(*RETURNS.fieldNames()).unionByName(numbered_returns(fresh, int(top) + 1))
    return materialize(combined, f"{job_folder(spark, 'append_returns', base_dir, as_of)}/returns")


APPEND_RETURNS_SQL = """
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY ingested_at DESC, order_item_id,
  order_id NULLS FIRST, product_id NULLS FIRST, quantity NULLS FIRST, unit_price_at_order NULLS FIRST,
  discount_pct NULLS FIRST) AS rn FROM order_items) WHERE rn = 1 AND quantity < 0
  AND order_item_id NOT IN (SELECT order_item_id FROM prior_returns))
SELECT return_id, order_item_id, quantity_returned, return_date FROM prior_returns
UNION ALL
SELECT (SELECT coalesce(max(return_id), 0) FROM prior_returns) + row_number() OVER (ORDER BY order_item_id),
  order_item_id, CAST(abs(quantity) AS INTEGER), DATE '2026-08-19' FROM l
"""


def export_returns_csv(spark: SparkSession, base_dir: str, as_of: dt.date = retail.AS_OF) -> DataFrame:
    """Returns exported as CSV with a header and ISO dates, then read back with their schema."""
    from scrubline.sources.files import read_csv, write_csv

    items = Tables(spark, base_dir).order_items
    folder = job_folder(spark, "export_returns_csv", base_dir, as_of)
    returns = extract_return_table(items, as_of)
    write_csv(returns.orderBy("return_id"), f"{folder}/returns_csv")
    return read_csv(spark, f"{folder}/returns_csv", RETURNS)


# ------------------------------------------------------------------ pipeline step


def sold_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines that are no returns, with unknown products pointed at the placeholder."""
    kept = lines.where(~F.coalesce(F.col("quantity") < 0, F.lit(False)))
    kept = reassign_orphans(kept, "product_id", products, "product_id", retail.PLACEHOLDER_PRODUCT["product_id"])
    return kept.drop("ingested_at")


def clean_order_item_tables(
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    as_of: dt.date = retail.AS_OF,
    removed_orders: DataFrame | None = None,
    latest: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Deduplicated lines without double-submit orders or returns, orphans at -1.

    Returns (clean lines, returns with dense ids). ``latest`` may supply the
    already computed latest version of each line.
    """
    lines = latest if latest is not None else latest_lines(items)
    if removed_orders is None:
        _, removed_orders, _ = clean_order_tables(orders)
    lines = delete_by_keys(lines, "order_id", removed_orders, "order_id")
    returns = numbered_returns(returns_of(lines, as_of))
    return sold_lines(lines, products), returns


def clean_order_items(spark: SparkSession, base_dir: str, as_of: dt.date = retail.AS_OF) -> DataFrame:
    """Cleaned order lines; also writes this run's returns."""
    t = Tables(spark, base_dir)
    folder = job_folder(spark, "clean_order_items", base_dir, as_of)
    _, removed, _ = clean_order_tables(t.shop_orders)
    removed = materialize(removed, f"{folder}/removed_order_ids")
    kept, returns = clean_order_item_tables(t.order_items, t.shop_orders, t.products, as_of, removed)
    materialize(returns, f"{folder}/returns")
    return materialize(kept, f"{folder}/order_items")


_LATEST_LINES_SQL = """
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY ingested_at DESC, order_item_id,
    order_id NULLS FIRST, product_id NULLS FIRST, quantity NULLS FIRST, unit_price_at_order NULLS FIRST,
    discount_pct NULLS FIRST) AS rn FROM order_items) WHERE rn = 1"""

_CLEAN_ORDER_REMOVED_SQL = """
  SELECT DISTINCT order_id FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC, order_id, customer_id NULLS FIRST,
      order_date NULLS FIRST, order_status NULLS FIRST, payment_method NULLS FIRST, shipping_cost NULLS FIRST,
      total_amount NULLS FIRST, marketing_channel NULLS FIRST) AS rn FROM shop_orders) cur
  WHERE rn = 1 AND order_id NOT IN (
    SELECT order_id FROM (SELECT order_id, row_number() OVER (PARTITION BY customer_id, order_date ORDER BY order_id) AS rk
      FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC, order_id,
        customer_id NULLS FIRST, order_date NULLS FIRST, order_status NULLS FIRST, payment_method NULLS FIRST,
        shipping_cost NULLS FIRST, total_amount NULLS FIRST, marketing_channel NULLS FIRST) AS rn FROM shop_orders) WHERE rn = 1))
    WHERE rk = 1)"""

CLEAN_ORDER_ITEMS_SQL = f"""
WITH l AS ({_LATEST_LINES_SQL}), rm AS ({_CLEAN_ORDER_REMOVED_SQL})
SELECT order_item_id, order_id,
  CASE WHEN EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id) THEN product_id ELSE -1 END AS product_id,
  quantity, unit_price_at_order, discount_pct
FROM l WHERE NOT EXISTS (SELECT 1 FROM rm WHERE rm.order_id = l.order_id) AND NOT coalesce(quantity < 0, false)
"""

ORDER_LINE_RECONCILIATION_SQL = f"""
WITH l AS ({_LATEST_LINES_SQL}),
g AS (SELECT customer_id, order_date, min(order_id) AS kept FROM shop_orders GROUP BY customer_id, order_date),
rm AS (SELECT DISTINCT o.order_id FROM shop_orders o JOIN g
         ON o.customer_id IS NOT DISTINCT FROM g.customer_id AND o.order_date IS NOT DISTINCT FROM g.order_date
       WHERE o.order_id NOT IN (SELECT kept FROM g WHERE kept IS NOT NULL)),
f AS (SELECT l.quantity, rm.order_id IS NOT NULL AS gone FROM l LEFT JOIN rm ON l.order_id = rm.order_id)
SELECT count(*) AS lines_in, count(*) FILTER (WHERE NOT gone AND NOT coalesce(quantity < 0, false)) AS kept,
  count(*) FILTER (WHERE NOT gone AND quantity < 0) AS returned, count(*) FILTER (WHERE gone) AS cascade_removed
FROM f
"""
