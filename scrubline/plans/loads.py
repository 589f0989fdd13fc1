"""Cleaned tables that follow each load instead of being cleaned anew.

A load changes the orders and lines that it names, and through them others: an
order may lose its place to an earlier one of the same customer and day, or
get it back, and the lines of such orders come and go. Only these rows are
worked out again and written. The
first load into an empty table is the full cleaning, so any split of the rows
into loads ends in the same tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from scrubline.functions.dates import parse_store_day
from scrubline.operators.changes import row_changes
from scrubline.operators.dedupe import latest_versions
from scrubline.operators.integrity import rows_of_keys, splittable
from scrubline.operators.repair import blank_to_null
from scrubline.plans.orders import CLEAN_ORDER_COLUMNS
from scrubline.plans.reviews import merged_people, orders_of_people, sales_rows
from scrubline.sources.ranges import SPAN, RangedTables
from scrubline.sources.schemas import ORDER_ITEMS, SHOP_ORDERS
from scrubline.sources.storage import job_folder, latest_version, materialize, new_version, publish_version, work_copy
from scrubline.sources.tables import Tables, files_mark

#: Start of the newest load of orders and lines.
LOAD_START = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def _changed_versions(stored: DataFrame, load: DataFrame, key: str) -> DataFrame:
    """The newest version of each id that the load names, if it differs from the stored one."""
    columns = load.columns
    named = rows_of_keys(stored.select(*columns), key, load)
    newest = latest_versions(named.unionByName(load), key)
    same = named.select(F.col(key).alias("_id"), F.struct(*columns).alias("_stored"))
    return newest.join(same, (F.col(key) == F.col("_id")) & F.struct(*columns).eqNullSafe(F.col("_stored")), "left_anti")


def changed_orders(stored: DataFrame, load: DataFrame, with_twins: Callable[[DataFrame], DataFrame], work: str) -> DataFrame:
    """The orders whose stored row the load changes, as they are now.

    ``with_twins`` adds the column ``twins``, equal for orders of which only
    the lowest id is ``kept``; an order with NULL there is always kept. An
    order that the load does not name changes when its twin comes or goes.
    """
    fresh = work_copy(with_twins(_changed_versions(stored, load, "order_id")), f"{work}/new_orders")
    earlier = rows_of_keys(stored, "order_id", fresh)
    groups = fresh.select("twins").unionByName(earlier.select("twins")).where("twins is not null").distinct()
    others = work_copy(rows_of_keys(rows_of_keys(stored, "twins", groups), "order_id", fresh, others=True), f"{work}/twins")
    members = fresh.withColumn("kept", F.lit(None).cast("boolean")).unionByName(others)
    lowest = members.where("twins is not null").groupBy(*splittable("twins")).agg(F.min("order_id").alias("_lowest"), F.count(F.lit(1)).alias("n"))
    lowest = lowest.where("n > 1").select(F.col("twins").alias("_twins"), "_lowest")
    lowest = work_copy(lowest, f"{work}/lowest")
    repeated = lowest.select(F.col("_twins").alias("twins"))
    judged = rows_of_keys(members, "twins", repeated).join(lowest, F.col("twins") == F.col("_twins")).drop("_twins")
    single = rows_of_keys(members, "twins", repeated, others=True).withColumn("_lowest", F.col("order_id"))
    now = F.col("order_id") == F.col("_lowest")
    return judged.unionByName(single).where(~F.col("kept").eqNullSafe(now)).withColumn("kept", now).drop("_lowest")


class CleanOrders:
    """Cleaned orders under ``folder``, kept up to date load by load."""

    def __init__(self, spark: SparkSession, folder: str, span: int = SPAN):
        self.tables, self.folder = RangedTables(spark, folder, span), folder
        self.schema = _order_schema(self._with_twins(spark.createDataFrame([], SHOP_ORDERS)))

    @staticmethod
    def _with_twins(orders: DataFrame) -> DataFrame:
        return orders.withColumn("twins", F.struct("customer_id", "order_date"))

    @staticmethod
    def _clean(orders: DataFrame) -> DataFrame:
        clean: dict[str, Column] = {"order_date": parse_store_day("order_date"), "payment_method": blank_to_null("payment_method")}
        return orders.where("kept").select(*[clean.get(c, F.col(c)).alias(c) for c in CLEAN_ORDER_COLUMNS])

    def rows(self) -> DataFrame:
        """The cleaned orders after the last load."""
        return self._clean(self.tables.read("orders", self.schema))

    def apply(self, load: str, orders: DataFrame) -> DataFrame:
        """Take in loaded orders; returns the cleaned orders that this added, changed or removed."""
        self.tables.merge_parts("orders", self.schema)
        stored = self.tables.read("orders", self.schema)
        changed = self.tables.put("orders", changed_orders(stored, orders, self._with_twins, f"{self.folder}/work"))
        before = rows_of_keys(stored, "order_id", changed)
        changes = materialize(row_changes(self._clean(before), self._clean(changed), "order_id"), f"{self.folder}/changes/{load}")
        self.tables.commit(load)
        return changes

    def changes(self, load: str) -> DataFrame:
        """What :meth:`apply` returned for a load."""
        return self.tables.spark.read.parquet(latest_version(self.tables.spark, f"{self.folder}/changes/{load}"))


class SalesTable:
    """Sold lines under ``folder``, kept up to date load by load while customers and products stay as they are."""

    def __init__(self, spark: SparkSession, folder: str, customers: DataFrame, products: DataFrame, span: int = SPAN):
        self.spark, self.tables, self.folder, self.products = spark, RangedTables(spark, folder, span), folder, products
        people = latest_version(spark, f"{folder}/people")
        if people is None:
            people = new_version(f"{folder}/people")
            for name, pairs in zip(("survivors", "aliases"), merged_people(customers, f"{folder}/work"), strict=True):
                pairs.write.parquet(f"{people}/{name}")
            publish_version(spark, f"{folder}/people", people)
        self.people = [spark.read.parquet(f"{people}/{name}") for name in ("survivors", "aliases")]
        self.orders = _order_schema(self._with_twins(spark.createDataFrame([], SHOP_ORDERS)))
        none = spark.createDataFrame([], ORDER_ITEMS)
        self.sales = _nullable(sales_rows(none, self._of_people(spark.createDataFrame([], self.orders)), products).schema)
        # Sales are stored as the changes that each load made.
        self.stored = StructType([self.sales[0], StructField("change", StringType()), *self.sales[1:]])

    def _with_twins(self, orders: DataFrame) -> DataFrame:
        orders = orders_of_people(orders.withColumn("person", F.col("customer_id")), *self.people, column="person")
        orders = orders.withColumn("order_day", parse_store_day("order_date"))
        known = F.col("person").isNotNull() & F.col("order_day").isNotNull()
        return orders.withColumn("twins", F.when(known, F.struct("person", "order_day")))

    @staticmethod
    def _of_people(orders: DataFrame) -> DataFrame:
        return orders.where("kept").select("order_id", "order_day", F.col("person").alias("customer_id"), "marketing_channel")

    def rows(self) -> DataFrame:
        """The sold lines after the last load."""
        return self.tables.read("sales", self.stored).where("change <> 'removed'").drop("change")

    def apply(self, load: str, orders: DataFrame, lines: DataFrame) -> DataFrame:
        """Take in loaded orders and lines; returns the sold lines that this added, changed or removed."""
        work = f"{self.folder}/work"
        for name, schema in (("orders", self.orders), ("lines", ORDER_ITEMS), ("sales", self.stored)):
            self.tables.merge_parts(name, schema)
        stored_orders, stored_lines = self.tables.read("orders", self.orders), self.tables.read("lines", ORDER_ITEMS)
        changed = changed_orders(stored_orders, orders, lambda new: self._with_twins(work_copy(new, f"{work}/versions")), work)
        changed = self.tables.put("orders", changed)
        versions = self.tables.put("lines", _changed_versions(stored_lines, lines, "order_item_id"))
        others = rows_of_keys(rows_of_keys(stored_lines, "order_id", changed), "order_item_id", versions, others=True)
        touched = versions.unionByName(work_copy(others, f"{work}/touched_lines"))

        unchanged = rows_of_keys(rows_of_keys(stored_orders, "order_id", touched), "order_id", changed, others=True)
        after = sales_rows(touched, self._of_people(unchanged.unionByName(changed)), self.products)
        before = rows_of_keys(self.rows(), "order_item_id", touched).select(*after.columns)
        changes = self.tables.put("sales", row_changes(before, after, "order_item_id"))
        self.tables.commit(load)
        return changes

    def changes(self, load: str) -> DataFrame:
        """What :meth:`apply` returned for a load."""
        return self.tables.part("sales", load)


def _nullable(schema: StructType) -> StructType:
    return StructType([StructField(f.name, f.dataType) for f in schema.fields])


def _order_schema(orders: DataFrame) -> StructType:
    return _nullable(StructType([*orders.schema.fields, StructField("kept", BooleanType())]))


def _after_load(spark: SparkSession, root: str, open_table: Callable, tables: list[DataFrame], load_start: dt.datetime) -> DataFrame:
    """Changes that the rows of ``tables`` from ``load_start`` on make to the table stored under ``root``.

    The stored table serves if it holds exactly the earlier rows, as their
    files mark them; else they are loaded into a new one first. A load that is
    already in the table is not applied again: its changes are read back.
    """
    arrived = F.coalesce(F.col("ingested_at") >= F.lit(load_start), F.lit(False))
    earlier, load = [t.where(~arrived) for t in tables], [t.where(arrived) for t in tables]
    before, after = (";".join(map(files_mark, part)).replace(":", "_") for part in (earlier, tables))
    folder = latest_version(spark, root)
    table = open_table(folder) if folder else None
    loads = table.tables.loads() if table else []
    if before != after and loads[-2:] == [before, after]:
        return table.changes(after)
    if loads[-1:] != [before]:
        folder = new_version(root)
        table = open_table(folder)
        table.apply(before, *earlier)
        publish_version(spark, root, folder)
    return table.apply(after, *load)


def clean_order_changes(spark: SparkSession, base_dir: str, load_start: dt.datetime = LOAD_START) -> DataFrame:
    """Cleaned orders that the load from ``load_start`` on added, changed or removed in the stored ones."""
    root = job_folder(spark, "clean_order_changes", base_dir)
    return _after_load(spark, root, lambda folder: CleanOrders(spark, folder), [Tables(spark, base_dir).shop_orders], load_start)


def refresh_sales_after_load(spark: SparkSession, base_dir: str, load_start: dt.datetime = LOAD_START) -> DataFrame:
    """Sold lines that the load of orders and lines from ``load_start`` on added, changed or removed in the stored ones."""
    t = Tables(spark, base_dir)
    root = job_folder(spark, "refresh_sales_after_load", base_dir, files_mark(t.customers), files_mark(t.products))
    return _after_load(
        spark, root, lambda folder: SalesTable(spark, folder, t.customers, t.products), [t.shop_orders, t.order_items], load_start
    )
