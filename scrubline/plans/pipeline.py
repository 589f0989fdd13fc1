"""End-to-end cleaning of the store tables and the before/after quality report.

``clean_all_tables`` runs every repair in a fixed order (customer repairs
and merges, order de-duplication and dates, the no-orders segment, returns,
categories and price flags, the placeholder product and orphan lines,
stock), writes the results as one snapshot and returns its manifest. Results that later steps read (merged customers,
cleaned orders, removed order ids, the latest version of every line of the
orders that stay) are read back from their written copies, so
each step has a short, durable lineage and the largest table is
de-duplicated once rather than once per use.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.operators.integrity import childless, delete_by_keys
from scrubline.plans import checks, retail
from scrubline.plans.customers import clean_customer_tables
from scrubline.plans.inventory import clean_inventory_table
from scrubline.plans.order_items import extract_return_table, latest_lines, numbered_returns, returns_of, sold_lines
from scrubline.plans.orders import clean_order_tables, removed_orders
from scrubline.plans.products import clean_product_table
from scrubline.sources.schemas import RETURNS, STORE_TABLES
from scrubline.sources.snapshot import SnapshotWriter, read_manifest, read_snapshot_table, snapshot_summary, write_snapshot
from scrubline.sources.storage import job_folder, materialize, new_version, publish_version
from scrubline.sources.tables import Tables


def clean_all(spark: SparkSession, base_dir: str, snapshot: SnapshotWriter, work: str, as_of: dt.date = retail.AS_OF) -> None:
    """Write every cleaned table into ``snapshot``, in pipeline order.

    Tables that later steps build on are read back from the snapshot, and
    intermediate results that are not outputs (such as the removed
    double-submit ids) go to ``work``.
    """
    t = Tables(spark, base_dir)
    customers, orders, dictionary = clean_customer_tables(t.customers, t.shop_orders, t.city_variants, work)
    customers = snapshot.add("customers", customers)
    clean_orders, _, quarantine = clean_order_tables(orders, work)
    clean_orders = snapshot.add("orders", clean_orders)
    # The written orders tell which ids are gone, so double submits are not looked for twice.
    removed = materialize(removed_orders(t.shop_orders, clean_orders), f"{work}/removed_order_ids")
    snapshot.add("order_date_quarantine", quarantine)
    snapshot.add("customers_without_orders", childless(customers, "customer_id", clean_orders, "customer_id"))
    lines = delete_by_keys(latest_lines(t.order_items).drop("ingested_at"), "order_id", removed)
    lines = materialize(lines, f"{work}/latest_lines")
    snapshot.add("order_items", sold_lines(lines, t.products))
    prior = t.prior_returns
    top = prior.agg(F.max("return_id")).first()[0] or 0
    returns = prior.select(*RETURNS.fieldNames()).unionByName(numbered_returns(_new_returns(t, lines, as_of), int(top) + 1))
    snapshot.add("returns", returns)
    snapshot.add("products", clean_product_table(t.products))
    snapshot.add("inventory", clean_inventory_table(t.inventory))
    snapshot.add("city_dictionary", dictionary)


def _new_returns(t: Tables, lines: DataFrame, as_of: dt.date) -> DataFrame:
    """This run's returns: negative lines of kept orders not returned in an earlier run."""
    fresh = returns_of(lines, as_of)
    seen = t.prior_returns.select(F.col("order_item_id").alias("_seen"))
    return fresh.join(seen, F.col("order_item_id") == F.col("_seen"), "left_anti")


def clean_all_tables(spark: SparkSession, base_dir: str, as_of: dt.date = retail.AS_OF) -> DataFrame:
    """Run the whole cleaning and write one snapshot; returns its manifest.

    Also publishes the no-orders segment as the temporary view
    ``customers_without_orders`` over the written snapshot.
    """
    return snapshot_summary(read_manifest(spark, new_clean_snapshot(spark, base_dir, as_of)))


def new_clean_snapshot(spark: SparkSession, base_dir: str, as_of: dt.date = retail.AS_OF) -> str:
    """Clean the tables as they are now into a new snapshot; returns its folder."""
    folder = job_folder(spark, "clean_all_tables", base_dir, as_of)
    snap = new_version(f"{folder}/snapshot")
    writer = SnapshotWriter(spark, snap)
    clean_all(spark, base_dir, writer, f"{folder}/work", as_of)
    writer.commit()
    publish_version(spark, f"{folder}/snapshot", snap)
    read_snapshot_table(spark, snap, "customers_without_orders").createOrReplaceTempView("customers_without_orders")
    return snap


def write_clean_snapshot(spark: SparkSession, base_dir: str, as_of: dt.date = retail.AS_OF) -> DataFrame:
    """Cleaned orders, lines, products, stock and returns written as one snapshot.

    Each table is the result of its own cleaning job over the raw tables; the
    manifest read back from the snapshot is returned.
    """
    t = Tables(spark, base_dir)
    folder = job_folder(spark, "write_clean_snapshot", base_dir, as_of)
    orders, removed, _ = clean_order_tables(t.shop_orders, f"{folder}/work")
    removed = materialize(removed, f"{folder}/work/removed_order_ids")
    latest = materialize(latest_lines(t.order_items), f"{folder}/work/latest_lines")
    lines = sold_lines(delete_by_keys(latest, "order_id", removed), t.products)
    tables = {
        "orders": orders,
        "order_items": lines,
        "products": clean_product_table(t.products),
        "inventory": clean_inventory_table(t.inventory),
        "returns": extract_return_table(t.order_items, as_of, latest),
    }
    snap = new_version(f"{folder}/snapshot")
    manifest = write_snapshot(spark, tables, snap)
    publish_version(spark, f"{folder}/snapshot", snap)
    return snapshot_summary(manifest)


def quality_report(spark: SparkSession, base_dir: str, as_of: dt.date = retail.AS_OF) -> DataFrame:
    """Violations per re-check rule on the raw tables and on the cleaned snapshot.

    Columns: rule, table_name, before, after. Rules the cleaning repairs drop
    to zero; rules it only reports (short phones, the postal marker, aliases
    without an original) keep their counts, which the report makes visible.
    """
    snap = new_clean_snapshot(spark, base_dir, as_of)
    t = Tables(spark, base_dir)
    raw = {name: t.get(name) for name in STORE_TABLES}
    cleaned = {
        "customers": read_snapshot_table(spark, snap, "customers"),
        "shop_orders": read_snapshot_table(spark, snap, "orders"),
        "order_items": read_snapshot_table(spark, snap, "order_items"),
        "products": read_snapshot_table(spark, snap, "products"),
        "inventory": read_snapshot_table(spark, snap, "inventory"),
    }
    before = checks.violation_counts(raw).withColumnRenamed("violations", "before")
    after = checks.violation_counts(cleaned).select(F.col("rule").alias("_rule"), F.col("violations").alias("after"))
    table_of = F.create_map(*[F.lit(x) for kv in checks.RULE_TABLE.items() for x in kv])
    position = F.create_map(*[F.lit(x) for i, r in enumerate(checks.RULE_ORDER) for x in (r, i)])
    joined = before.join(after, before["rule"] == after["_rule"], "inner")
    ordered = joined.orderBy(F.element_at(position, F.col("rule")))
    return ordered.select("rule", F.element_at(table_of, F.col("rule")).alias("table_name"), "before", "after")
