"""Reviews across the store tables: lists that people check before or after the cleaning.

Jobs take ``(spark, base_dir)`` and return a DataFrame; ``*_SQL`` constants
give the same result in plain SQL over the raw tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubline.functions.dates import parse_store_day, utc_day, utc_midnight_micros
from scrubline.functions.text import is_missing, is_padded, normal_form
from scrubline.operators.audit import Rule, audit_columns, audit_rows
from scrubline.operators.dedupe import column_order, keep_first, latest_versions
from scrubline.operators.integrity import chained_map, delete_by_keys, remap_few, splittable
from scrubline.operators.repair import blank_to_null
from scrubline.plans import retail
from scrubline.plans.customers import alias_pairs, email_survivor_map, merge_by_email, survivor_order
from scrubline.plans.order_items import latest_lines, numbered_returns, returns_of
from scrubline.plans.products import clean_product_table
from scrubline.sources.schemas import ORDER_BILLS
from scrubline.sources.storage import job_folder, materialize, work_copy
from scrubline.sources.tables import Tables, read_table


def line_amount(quantity: Column, price: Column, discount: Column) -> Column:
    """quantity x price less the discount in percent, exact to four places."""
    cents = quantity.cast("decimal(12,0)") * price * (F.lit(100) - discount).cast("decimal(6,0)")
    return (cents.cast("decimal(34,2)") * F.lit("0.01").cast("decimal(3,2)")).cast("decimal(38,4)")


def city_category_brand_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers and products whose city, category or brand is missing or padded."""
    t = Tables(spark, base_dir)

    def rules(name: str) -> list[Rule]:
        return [Rule("missing", is_missing(name)), Rule("padded", is_padded(name))]

    cities = audit_columns(t.customers, ["customer_id"], ["city"], rules, "column_name")
    labels = audit_columns(t.products, ["product_id"], ["category", "brand"], rules, "column_name")
    return cities.withColumnRenamed("customer_id", "row_id").unionByName(labels.withColumnRenamed("product_id", "row_id")).select(
        "column_name", "row_id", "value", "rule"
    )


def _missing_or_padded_sql(table: str, key: str, column: str) -> str:
    return f"""
SELECT '{column}' AS column_name, {key} AS row_id, {column} AS value, 'missing' AS rule FROM {table}
WHERE {column} IS NULL OR trim({column}, ' ') = ''
UNION ALL SELECT '{column}', {key}, {column}, 'padded' FROM {table} WHERE {column} <> trim({column}, ' ')"""


CITY_CATEGORY_BRAND_AUDIT_SQL = " UNION ALL ".join(
    [
        _missing_or_padded_sql("customers", "customer_id", "city"),
        _missing_or_padded_sql("products", "product_id", "category"),
        _missing_or_padded_sql("products", "product_id", "brand"),
    ]
)


def orders_without_customer_or_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders that name no customer or carry no order date."""
    rules = [Rule("no_customer", F.col("customer_id").isNull()), Rule("no_date", F.col("order_date").isNull())]
    keep = ["order_id", "customer_id", "order_date", "order_status", "total_amount"]
    return audit_rows(Tables(spark, base_dir).shop_orders, keep, rules)


ORDERS_WITHOUT_CUSTOMER_OR_DATE_SQL = """
SELECT order_id, customer_id, order_date, order_status, total_amount, 'no_customer' AS rule FROM shop_orders WHERE customer_id IS NULL
UNION ALL SELECT order_id, customer_id, order_date, order_status, total_amount, 'no_date' FROM shop_orders WHERE order_date IS NULL
"""


def quantity_and_launch_extremes(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` order lines with the largest quantities and the ``n`` products launched first and last."""
    t = Tables(spark, base_dir)

    def top(name: str, df: DataFrame, key: str, value: str, descending: bool) -> DataFrame:
        order = [F.desc(value) if descending else F.asc(value), F.asc(key)]
        rows = df.where(F.col(value).isNotNull()).orderBy(*order).limit(n)
        return rows.select(
            F.lit(name).alias("list"),
            F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
            F.col(key).alias("row_id"),
            (F.col(value) if value == "quantity" else F.lit(None)).cast("int").alias("quantity"),
            (F.col(value) if value == "launch_date" else F.lit(None)).cast("date").alias("launch_date"),
        )

    return (
        top("largest_quantity", t.order_items, "order_item_id", "quantity", True)
        .unionByName(top("earliest_launch", t.products, "product_id", "launch_date", False))
        .unionByName(top("latest_launch", t.products, "product_id", "launch_date", True))
    )


QUANTITY_AND_LAUNCH_EXTREMES_SQL = """
WITH a AS (
  SELECT 'largest_quantity' AS list, row_number() OVER (ORDER BY quantity DESC, order_item_id) AS rank, order_item_id AS row_id,
    quantity, CAST(NULL AS DATE) AS launch_date FROM order_items WHERE quantity IS NOT NULL
  UNION ALL SELECT 'earliest_launch', row_number() OVER (ORDER BY launch_date, product_id), product_id, NULL, launch_date
    FROM products WHERE launch_date IS NOT NULL
  UNION ALL SELECT 'latest_launch', row_number() OVER (ORDER BY launch_date DESC, product_id), product_id, NULL, launch_date
    FROM products WHERE launch_date IS NOT NULL)
SELECT list, CAST(rank AS INTEGER) AS rank, row_id, quantity, launch_date FROM a WHERE rank <= 20
"""


def returns_ledger(spark: SparkSession, base_dir: str, as_of: dt.date = retail.AS_OF) -> DataFrame:
    """Returns with the order, product, price and value of the returned line; written as a table."""
    folder = job_folder(spark, "returns_ledger", base_dir, as_of)
    lines = materialize(latest_lines(Tables(spark, base_dir).order_items).where("quantity < 0"), f"{folder}/lines")
    numbered = numbered_returns(returns_of(lines, as_of))
    value = line_amount(F.col("quantity_returned"), F.col("unit_price_at_order"), F.col("discount_pct"))
    ledger = numbered.join(lines.drop("quantity", "ingested_at"), "order_item_id").select(
        *("return_id", "order_item_id", "order_id", "product_id", "quantity_returned", "unit_price_at_order", "discount_pct"),
        value.alias("return_value"),
        "return_date",
    )
    return materialize(ledger, f"{folder}/ledger")


RETURNS_LEDGER_SQL = """
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY ingested_at DESC, order_item_id,
  order_id NULLS FIRST, product_id NULLS FIRST, quantity NULLS FIRST, unit_price_at_order NULLS FIRST,
  discount_pct NULLS FIRST) AS rn FROM order_items) WHERE rn = 1 AND quantity < 0)
SELECT row_number() OVER (ORDER BY order_item_id) AS return_id, order_item_id, order_id, product_id,
  CAST(abs(quantity) AS INTEGER) AS quantity_returned, unit_price_at_order, discount_pct,
  CAST(abs(quantity) * (unit_price_at_order * 100)::BIGINT * (100 - discount_pct) AS DECIMAL(38,4)) / 10000 AS return_value,
  DATE '2026-08-19' AS return_date FROM l
"""


def order_total_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose billed total is more than a grosz off what lines, discounts and shipping come to.

    An order's newest bill counts. Orders that lack a figure on the bill or on
    any line cannot be compared; they are written to a side output.
    """
    folder = job_folder(spark, "order_total_consistency", base_dir)
    bills = read_table(spark, base_dir, "order_bills", ORDER_BILLS).where("order_id is not null")
    newest = bills.groupBy(*splittable("order_id")).agg(F.max(F.struct("bill_id", "total_amount", "shipping_cost")).alias("b"))
    newest = newest.select("order_id", "b.total_amount", "b.shipping_cost")
    amount = line_amount(F.col("quantity"), F.col("unit_price_at_order"), F.col("discount_pct"))
    lines = latest_lines(Tables(spark, base_dir).order_items).where("order_id is not null")
    sums = lines.groupBy(*splittable("order_id")).agg(
        F.sum(amount).cast("decimal(38,4)").alias("lines_total"), F.count_if(amount.isNull()).alias("unknown")
    )
    joined = newest.join(sums.drop("_part"), "order_id", "left")
    comparable = F.col("total_amount").isNotNull() & F.col("shipping_cost").isNotNull() & (F.coalesce("unknown", F.lit(0)) == 0)
    expected = (F.coalesce("lines_total", F.lit(0).cast("decimal(38,4)")) + F.col("shipping_cost")).cast("decimal(38,4)")
    joined = materialize(joined.select("order_id", "total_amount", expected.alias("expected_total"), comparable.alias("comparable")), f"{folder}/totals")
    materialize(joined.where("not comparable").select("order_id", "total_amount"), f"{folder}/not_comparable")
    difference = (F.col("total_amount") - F.col("expected_total")).cast("decimal(38,4)")
    found = joined.where("comparable").select("order_id", "total_amount", "expected_total", difference.alias("difference"))
    return found.where("abs(difference) > 0.01")


ORDER_TOTAL_CONSISTENCY_SQL = """
WITH b AS (SELECT order_id, arg_max(bill_id, bill_id) AS bill_id FROM order_bills GROUP BY order_id),
n AS (SELECT o.* FROM order_bills o JOIN b USING (order_id, bill_id)),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY ingested_at DESC, order_item_id,
  order_id NULLS FIRST, product_id NULLS FIRST, quantity NULLS FIRST, unit_price_at_order NULLS FIRST,
  discount_pct NULLS FIRST) AS rn FROM order_items) WHERE rn = 1),
a AS (SELECT order_id, quantity * (unit_price_at_order * 100)::BIGINT * (100 - discount_pct) AS v FROM l),
s AS (SELECT order_id, sum(v) AS v, count(*) FILTER (WHERE v IS NULL) AS unknown FROM a WHERE order_id IS NOT NULL GROUP BY order_id),
e AS (SELECT n.order_id, n.total_amount, CAST(coalesce(s.v, 0) + (n.shipping_cost * 10000)::BIGINT AS DECIMAL(38,4)) / 10000 AS expected_total
      FROM n LEFT JOIN s USING (order_id) WHERE n.total_amount IS NOT NULL AND n.shipping_cost IS NOT NULL AND coalesce(s.unknown, 0) = 0)
SELECT order_id, total_amount, expected_total, total_amount - expected_total AS difference FROM e
WHERE abs(total_amount - expected_total) > 0.010001
"""


def orders_per_channel_quality(spark: SparkSession, base_dir: str, late_days: int = 3) -> DataFrame:
    """Share of orders with a missing payment, a bad total or a late arrival, per channel and month of arrival."""
    o = Tables(spark, base_dir).shop_orders
    day, total, status = parse_store_day("order_date"), F.col("total_amount"), F.col("order_status")
    defects = {
        "missing_payment_rate": is_missing("payment_method") & status.isNotNull() & (status != retail.CANCELLED),
        "bad_total_rate": total.isNull() | (total <= 0),
        "late_rate": day.isNotNull() & (F.unix_micros("ingested_at") >= utc_midnight_micros(day, late_days + 1)),
    }
    marked = o.select(
        F.nullif(normal_form("marketing_channel"), F.lit("")).alias("channel"),
        F.trunc(utc_day("ingested_at"), "month").alias("month"),
        *[F.coalesce(d, F.lit(False)).cast("int").alias(name) for name, d in defects.items()],
    )
    return marked.groupBy("channel", "month").agg(F.count(F.lit(1)).alias("orders"), *[F.avg(name).alias(name) for name in defects])


def double_submit_review(spark: SparkSession, base_dir: str) -> DataFrame:
    """Suspected double submits beside the order that would be kept: same total, same lines, seconds apart."""
    t = Tables(spark, base_dir)
    folder = job_folder(spark, "double_submit_review", base_dir)
    arrivals = t.shop_orders.groupBy("order_id").agg(F.min(F.unix_micros("ingested_at")).alias("arrived"))
    orders = latest_versions(t.shop_orders, "order_id").select(
        "order_id", "customer_id", parse_store_day("order_date").alias("day"), "total_amount", "shipping_cost"
    )
    line = F.struct("product_id", "quantity", "unit_price_at_order", "discount_pct")
    # Equal bags of lines have equal counts per line, whatever the order of the lines.
    lines = latest_lines(t.order_items).groupBy("order_id", line.alias("line")).agg(F.count(F.lit(1)).alias("n"))
    bags = lines.groupBy(*splittable("order_id")).agg(F.array_sort(F.collect_list(F.struct("line", "n"))).alias("lines")).drop("_part")
    full = orders.where("customer_id is not null and day is not null").join(arrivals, "order_id").join(bags, "order_id", "left")
    full = materialize(full, f"{folder}/orders")
    groups = full.groupBy(F.col("customer_id").alias("_c"), F.col("day").alias("_d")).agg(F.min("order_id").alias("kept_order_id"))
    pairs = full.join(groups, (F.col("customer_id") == F.col("_c")) & (F.col("day") == F.col("_d"))).where("order_id <> kept_order_id")
    kept = full.select(*[F.col(c).alias(f"k_{c}") for c in ("order_id", "total_amount", "shipping_cost", "lines", "arrived")])
    return pairs.join(kept, F.col("kept_order_id") == F.col("k_order_id")).select(
        "order_id",
        "kept_order_id",
        (F.col("total_amount").eqNullSafe(F.col("k_total_amount")) & F.col("shipping_cost").eqNullSafe(F.col("k_shipping_cost"))).alias("same_total"),
        F.col("lines").eqNullSafe(F.col("k_lines")).alias("same_lines"),
        F.floor(F.abs(F.col("arrived") - F.col("k_arrived")) / 1_000_000).cast("long").alias("seconds_apart"),
    )


def merged_people(customers: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Id maps of the two customer merges, by email and then by alias, among customers with an email.

    Writes the customers left after both merges.
    """
    email = F.nullif(normal_form("email"), F.lit(""))
    rows = customers.withColumn("_email", email)
    named = keep_first(rows.where("_email is not null"), ["_email"], survivor_order(customers))
    left = materialize(named.unionByName(rows.where("_email is null")), f"{folder}/merged_by_email")
    survivors = materialize(email_survivor_map(customers, email), f"{folder}/survivors")
    aliases = materialize(alias_pairs(left, F.col("_email")), f"{folder}/aliases")
    materialize(delete_by_keys(left.drop("_email"), "customer_id", aliases, "alias_customer_id"), f"{folder}/customers")
    return survivors, aliases


def orders_of_people(orders: DataFrame, survivors: DataFrame, aliases: DataFrame, column: str = "customer_id") -> DataFrame:
    """``orders`` with the customer id in ``column`` replaced by the one that is left after both merges."""
    return remap_few(orders, column, chained_map(survivors, aliases))


def unified_orders(spark: SparkSession, base_dir: str, folder: str) -> DataFrame:
    """Each person's orders under one customer id, an order submitted twice in one day once.

    Customers without an email never merge. Writes the customers left after
    both merges and the removed orders with the order kept instead.
    """
    t = Tables(spark, base_dir)
    latest = work_copy(latest_versions(t.shop_orders, "order_id"), f"{folder}/latest_orders")
    orders = orders_of_people(latest, *merged_people(t.customers, folder))
    orders = orders.select(
        *("order_id", "customer_id", parse_store_day("order_date").alias("order_day"), "order_status"),
        blank_to_null("payment_method").alias("payment_method"),
        *("shipping_cost", "total_amount", "marketing_channel"),
    )
    orders = materialize(orders, f"{folder}/all_orders")
    days = orders.where("customer_id is not null and order_day is not null").groupBy(*splittable("customer_id", "order_day"))
    kept = days.agg(F.min("order_id").alias("kept_order_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("_part", "n")
    removed = orders.join(kept, ["customer_id", "order_day"]).where("order_id <> kept_order_id").select("order_id", "kept_order_id")
    removed = materialize(removed, f"{folder}/removed_orders")
    return materialize(delete_by_keys(orders, "order_id", removed), f"{folder}/orders")


def unified_order_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """One clean order history per person; see :func:`unified_orders`."""
    return unified_orders(spark, base_dir, job_folder(spark, "unified_order_history", base_dir))


def sales_rows(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Sold lines of ``orders`` with day, customer, channel, category, brand and net amount.

    ``lines`` and ``orders`` hold one row per id; returned lines are left out.
    """
    one_each = keep_first(products, ["product_id"], column_order(products))
    known = clean_product_table(one_each).select(F.col("product_id").alias("_id"), "category", "brand")
    placeholder = retail.PLACEHOLDER_PRODUCT["product_id"]
    unknown = known.where(F.col("_id") == placeholder).select(F.struct("category", "brand")).scalar()
    amount = line_amount(F.col("quantity"), F.col("unit_price_at_order"), F.col("discount_pct"))
    orders = orders.select("order_id", "order_day", "customer_id", "marketing_channel")
    # One join tells both whether the product is known and what it is.
    sold = lines.where(~F.coalesce(F.col("quantity") < 0, F.lit(False))).drop("ingested_at")
    sales = sold.join(orders, "order_id").join(known, F.col("product_id") == F.col("_id"), "left").withColumn("_unknown", unknown)
    found = F.col("_id").isNotNull()
    return sales.select(
        *("order_item_id", "order_id", "order_day", "customer_id", "marketing_channel"),
        F.when(found, F.col("product_id")).otherwise(F.lit(placeholder).cast("long")).alias("product_id"),
        *[F.when(found, F.col(c)).otherwise(F.col(f"_unknown.{c}")).alias(c) for c in ("category", "brand")],
        "quantity",
        amount.alias("net_amount"),
    )


def analysis_ready_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sold lines ready for analysis, see :func:`sales_rows`; written as a table."""
    t = Tables(spark, base_dir)
    folder = job_folder(spark, "analysis_ready_sales", base_dir)
    sales = sales_rows(latest_lines(t.order_items), unified_orders(spark, base_dir, folder), t.products)
    return materialize(sales, f"{folder}/sales")


def customer_merge_audit_trail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every customer id merged away, with its survivor, the rule that merged it and the orders moved.

    Follows the cleaning: the email merge first, then the alias merge over the
    rows left. Written as a table.
    """
    t = Tables(spark, base_dir)
    folder = job_folder(spark, "customer_merge_audit_trail", base_dir)
    kept, moved, id_map = merge_by_email(t.customers, t.shop_orders)
    kept = materialize(kept.select("customer_id", "_email"), f"{folder}/left")
    id_map = materialize(id_map, f"{folder}/email_map")

    def counted(pairs: DataFrame, orders: DataFrame, rule: str) -> DataFrame:
        """``pairs`` (merged id, survivor id) with the number of order rows that name the merged id."""
        rows = orders.where("customer_id is not null").groupBy(F.col("customer_id").alias("_c")).agg(F.count(F.lit(1)).alias("n"))
        pairs = pairs.toDF("customer_id", "survivor_id")
        return pairs.join(rows, F.col("customer_id") == F.col("_c"), "left").select(
            "customer_id", F.lit(rule).alias("rule"), "survivor_id", F.coalesce("n", F.lit(0)).cast("long").alias("orders_moved")
        )

    by_email = counted(id_map.select("old_customer_id", "new_customer_id"), t.shop_orders, "email")
    by_alias = counted(alias_pairs(kept, F.col("_email")), moved, "alias")
    nameless = t.customers.where("email is null and customer_id is not null").select("customer_id").distinct()
    lost = delete_by_keys(delete_by_keys(nameless, "customer_id", kept), "customer_id", id_map, "old_customer_id").select(
        "customer_id", F.lit("email").alias("rule"), F.lit(None).cast("long").alias("survivor_id"), F.lit(0).cast("long").alias("orders_moved")
    )
    return materialize(by_email.unionByName(lost).unionByName(by_alias), f"{folder}/trail")
