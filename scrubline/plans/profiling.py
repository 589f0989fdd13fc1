"""Cross-table profiles: loading checks, domains, NULLs, ranges, keys, rules.

Every profile reads each table once and returns a small tidy table; the
per-table pieces are combined with ``unionByName``. Jobs take
``(spark, base_dir)``; ``*_SQL`` constants give the same result in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubline.functions.dates import iso_text_of_store_day
from scrubline.functions.text import POSTAL_PATTERN
from scrubline.operators.integrity import has_parent
from scrubline.operators.profile import (
    distinct_estimates,
    encoding_profile,
    look_alikes,
    null_profile,
    range_summary,
    spelling_variants as spelling_variants_of,
    value_counts,
)
from scrubline.operators.repair import blank_to_null, clamped_min, marked_if_not, normalized_email, standardized_phone
from scrubline.plans import checks, retail
from scrubline.plans.customers import build_city_dictionary, with_standard_cities
from scrubline.sources.schemas import RAW_TABLES, STORE_TABLES
from scrubline.plans.products import CATEGORY_SQL
from scrubline.sources.storage import job_folder, materialize
from scrubline.sources.tables import Tables, read_table


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_raw_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count and NULL-key rows of each raw table, read with its declared schema.

    Fails with a message naming table and column when a stored table lacks a
    declared column or holds it in another type.
    """
    parts = []
    for name, schema in RAW_TABLES.items():
        df = read_table(spark, base_dir, name, check=True)
        key = schema.fieldNames()[0]
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count"), F.count_if(F.col(key).isNull()).alias("null_key_rows")).select(
                F.lit(name).alias("table_name"), "row_count", "null_key_rows"
            )
        )
    return _union(parts)


def spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values written several ways that are equal once trimmed and lower-cased."""
    t = Tables(spark, base_dir)
    return _union(
        [
            spelling_variants_of(t.customers, "customers", ["first_name", "email"]),
            spelling_variants_of(t.products, "products", ["product_name", "category", "brand"]),
            spelling_variants_of(t.inventory, "inventory", ["warehouse_location"]),
        ]
    )


def _spelling_sql(table: str, column: str) -> str:
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, lower(trim({column}, ' ')) AS normal_form,
  count(DISTINCT {column}) AS spellings, count(*) AS row_count
FROM {table} WHERE {column} IS NOT NULL GROUP BY 3 HAVING count(DISTINCT {column}) > 1"""


SPELLING_VARIANTS_SQL = "\nUNION ALL\n".join(
    _spelling_sql(t, c)
    for t, c in [
        ("customers", "first_name"),
        ("customers", "email"),
        ("products", "product_name"),
        ("products", "category"),
        ("products", "brand"),
        ("inventory", "warehouse_location"),
    ]
)

ID_COLUMNS = {
    "customers": "customer_id",
    "shop_orders": "order_id",
    "order_items": "order_item_id",
    "products": "product_id",
}


def repeated_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Primary ids held by more than one row, with the number of distinct whole rows."""
    t = Tables(spark, base_dir)
    parts = []
    for table, key in ID_COLUMNS.items():
        df = t.get(table).where(F.col(key).isNotNull())
        # Counting per id moves one (id, count) pair per map task and id; only
        # the rows of repeated ids are then compared whole.
        repeated = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)
        rows_of = df.join(repeated.select(key), key, "left_semi")
        whole = rows_of.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        kinds = whole.groupBy(key).agg(F.count(F.lit(1)).alias("distinct_rows"))
        parts.append(
            repeated.join(kinds, key).select(
                F.lit(table).alias("table_name"), F.col(key).alias("id"), F.col("row_count").cast("bigint"), "distinct_rows"
            )
        )
    return _union(parts)


REPEATED_IDS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, {k} AS id, count(*) AS row_count, count(DISTINCT {t}) AS distinct_rows
FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1"""
    for t, k in ID_COLUMNS.items()
)

RELATIONS = [
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("inventory", "product_id", "products", "product_id"),
    ("prior_returns", "order_item_id", "order_items", "order_item_id"),
]


def referential_integrity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Child rows, NULL references and dangling references per relation."""
    t = Tables(spark, base_dir)
    parts = []
    for child, fk, parent, pk in RELATIONS:
        c = has_parent(t.get(child).select(fk), fk, t.get(parent), pk, "_known")
        parts.append(
            c.agg(
                F.count(F.lit(1)).alias("child_rows"),
                F.count_if(F.col(fk).isNull()).alias("null_refs"),
                F.count_if(F.col(fk).isNotNull() & ~F.col("_known")).alias("dangling_refs"),
            ).select(F.lit(f"{child}.{fk}").alias("relation"), "child_rows", "null_refs", "dangling_refs")
        )
    return _union(parts)


REFERENTIAL_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}.{fk}' AS relation, count(*) AS child_rows, count(*) FILTER (WHERE {fk} IS NULL) AS null_refs,
  count(*) FILTER (WHERE {fk} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} WHERE {p}.{pk} = x.{fk})) AS dangling_refs
FROM {c} x"""
    for c, fk, p, pk in RELATIONS
)

FREQUENCY_COLUMNS = {
    "customers": ["city", "marketing_channel", "loyalty_member"],
    "shop_orders": ["order_status", "payment_method", "shipping_cost", "marketing_channel"],
    "order_items": ["discount_pct"],
    "products": ["category", "brand", "is_active"],
}


def value_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts per stored value of each low-cardinality column."""
    t = Tables(spark, base_dir)
    return _union([value_counts(t.get(table), table, cols) for table, cols in FREQUENCY_COLUMNS.items()])


def _text_sql(col: str, kind: str) -> str:
    if kind == "bool":
        return f"CASE WHEN {col} THEN 'true' WHEN NOT {col} THEN 'false' END"
    if kind == "money":
        return f"printf('%.2f', {col})"
    if kind == "int":
        return f"CAST({col} AS VARCHAR)"
    return col


_FREQ_KINDS = {"loyalty_member": "bool", "is_active": "bool", "shipping_cost": "money", "discount_pct": "int"}

VALUE_FREQUENCIES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, {_text_sql(c, _FREQ_KINDS.get(c, 'str'))} AS value,
  count(*) AS row_count FROM {t} GROUP BY 3"""
    for t, cols in FREQUENCY_COLUMNS.items()
    for c in cols
)

PROFILE_TABLES = ("customers", "shop_orders", "order_items", "products", "inventory", "prior_returns")


def column_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL and blank counts of every column of the six store tables."""
    t = Tables(spark, base_dir)
    return _union([null_profile(t.get(name), name) for name in PROFILE_TABLES])


def numeric_summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, minimum, maximum and mean of the money columns."""
    t = Tables(spark, base_dir)
    return _union(
        [
            range_summary(t.order_items, "order_items", ["unit_price_at_order"]),
            range_summary(t.products, "products", ["unit_price", "unit_cost"]),
            range_summary(t.shop_orders, "shop_orders", ["total_amount"]),
        ]
    )


NUMERIC_SUMMARIES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count({c}) AS non_null, min({c}) AS min_value,
  max({c}) AS max_value, avg(CAST({c} AS DOUBLE)) AS mean_value FROM {t}"""
    for t, c in [
        ("order_items", "unit_price_at_order"),
        ("products", "unit_price"),
        ("products", "unit_cost"),
        ("shop_orders", "total_amount"),
    ]
)


def date_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest and latest value of each date column."""
    t = Tables(spark, base_dir)
    parts = [
        range_summary(t.customers, "customers", ["birth_date"], mean=False),
        range_summary(t.products, "products", ["launch_date"], mean=False),
        range_summary(t.prior_returns, "prior_returns", ["return_date"], mean=False),
    ]
    return _union(parts).withColumnRenamed("min_value", "earliest").withColumnRenamed("max_value", "latest")


DATE_RANGES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count({c}) AS non_null, min({c}) AS earliest,
  max({c}) AS latest FROM {t}"""
    for t, c in [("customers", "birth_date"), ("products", "launch_date"), ("prior_returns", "return_date")]
)


def text_encoding_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct town and category spellings with their UTF-8 bytes in hex."""
    t = Tables(spark, base_dir)
    return _union([encoding_profile(t.customers, "customers", ["city"]), encoding_profile(t.products, "products", ["category"])])


def look_alike_spellings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Towns and categories that look like another spelling but are stored in different bytes."""
    t = Tables(spark, base_dir)
    return look_alikes(t.customers, "customers", ["city"]).unionByName(look_alikes(t.products, "products", ["category"]))


TEXT_ENCODING_PROFILE_SQL = """
SELECT 'customers' AS table_name, 'city' AS column_name, city AS value, lower(hex(encode(city))) AS hex, count(*) AS row_count
FROM customers GROUP BY city
UNION ALL
SELECT 'products', 'category', category, lower(hex(encode(category))), count(*) FROM products GROUP BY category
"""


def approx_distinct_per_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog++ distinct-value estimates for every column of the five store tables."""
    t = Tables(spark, base_dir)
    return _union([distinct_estimates(t.get(name), name) for name in STORE_TABLES])


def approx_top_products(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` products on the most order lines, with their line counts.

    Counts are exact: a partial aggregation sends one (product, count) pair
    per product and map task through the shuffle, which is cheaper than a
    sketch would make it and has no error.
    """
    items = Tables(spark, base_dir).order_items
    counts = items.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.count(F.lit(1)).alias("_c"))
    top = counts.orderBy(F.col("_c").desc(), F.col("product_id").asc()).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("_c").desc(), F.col("product_id").asc())).cast("int"))
    return ranked.select("rank", "product_id", F.col("_c").cast("double").alias("line_estimate"))


def rule_violation_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows or groups breaking each re-check rule on the raw tables."""
    t = Tables(spark, base_dir)
    return checks.violation_counts({name: t.get(name) for name in STORE_TABLES})


RULE_VIOLATION_COUNTS_SQL = """
SELECT 'email_not_normal' AS rule, count(*) FILTER (WHERE email <> lower(trim(email, ' '))) AS violations FROM customers
UNION ALL SELECT 'phone_bad_format', count(*) FILTER (WHERE phone IS NOT NULL AND phone <> 'unknown'
  AND NOT regexp_matches(phone, '^\\+48[0-9]{9}\\z')) FROM customers
UNION ALL SELECT 'postal_bad_format', count(*) FILTER (WHERE postal_code IS NOT NULL
  AND NOT regexp_matches(postal_code, '^[0-9]{2}-[0-9]{3}\\z')) FROM customers
UNION ALL SELECT 'repeated_emails', count(*) FROM (SELECT lower(trim(email, ' ')) FROM customers GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'alias_emails', count(*) FILTER (WHERE contains(email, '_dup@')) FROM customers
UNION ALL SELECT 'repeated_customer_day_orders', count(*) FROM (SELECT 1 FROM shop_orders GROUP BY customer_id, order_date HAVING count(*) > 1)
UNION ALL SELECT 'order_date_not_iso', count(*) FILTER (WHERE order_date IS NOT NULL
  AND NOT regexp_matches(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z')) FROM shop_orders
UNION ALL SELECT 'product_price_non_positive', count(*) FILTER (WHERE unit_price <= 0) FROM products
UNION ALL SELECT 'orphan_lines', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)) FROM order_items i
UNION ALL SELECT 'negative_stock', count(*) FILTER (WHERE stock_quantity < 0) FROM inventory
UNION ALL SELECT 'padded_location', count(*) FILTER (WHERE warehouse_location <> trim(warehouse_location, ' ')) FROM inventory
"""


def sampled_violation_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row-rule violation rates estimated from a 1% Bernoulli sample of each table."""
    t = Tables(spark, base_dir)
    return checks.sampled_rates({name: t.get(name) for name in STORE_TABLES})


def column_repairs(t: Tables) -> list[tuple[DataFrame, str, str, dict[str, tuple[Column, Column]]]]:
    """Every column repair applied alone to its raw table: (rows, table, id column, {column: (stored, repaired)})."""
    cities = with_standard_cities(t.customers.select("customer_id", F.col("city").alias("_old"), "city"), build_city_dictionary(t.city_variants))
    email, phone, postal = F.col("email"), F.col("phone"), F.col("postal_code")
    return [
        (
            t.customers,
            "customers",
            "customer_id",
            {
                "email": (email, normalized_email(email)),
                "phone": (phone, standardized_phone(phone, retail.PHONE_PREFIX, 9, retail.PHONE_SENTINEL)),
                "postal_code": (postal, marked_if_not(postal, POSTAL_PATTERN, retail.POSTAL_MARKER)),
            },
        ),
        (cities, "customers", "customer_id", {"city": (F.col("_old"), F.col("city"))}),
        (
            t.shop_orders,
            "shop_orders",
            "order_id",
            {
                "order_date": (F.col("order_date"), iso_text_of_store_day("order_date")),
                "payment_method": (F.col("payment_method"), blank_to_null("payment_method")),
            },
        ),
        (t.products, "products", "product_id", {"category": (F.col("category"), retail.canonical_category("category"))}),
        (
            t.inventory,
            "inventory",
            "product_id",
            {
                "stock_quantity": (F.col("stock_quantity"), clamped_min("stock_quantity", 0)),
                "warehouse_location": (F.col("warehouse_location"), F.trim("warehouse_location")),
            },
        ),
    ]


def repair_change_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values each column repair changes when applied alone to its raw table."""

    def changes(df: DataFrame, table: str, repairs: dict[str, tuple[Column, Column]]) -> DataFrame:
        counts = [F.count_if(~old.eqNullSafe(new)).alias(f"_c{i}") for i, (old, new) in enumerate(repairs.values())]
        entries = [F.struct(F.lit(name).alias("column_name"), F.col(f"_c{i}").alias("changed")) for i, name in enumerate(repairs)]
        stats = df.agg(F.count(F.lit(1)).alias("_rows"), *counts).select("_rows", F.explode(F.array(*entries)).alias("_e"))
        return stats.select(F.lit(table).alias("table_name"), "_e.column_name", F.col("_rows").alias("rows"), "_e.changed")

    return _union([changes(df, table, repairs) for df, table, _, repairs in column_repairs(Tables(spark, base_dir))])


def repair_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every value that a column repair changes, as stored and as repaired; written as a table."""

    def log(df: DataFrame, table: str, key: str, repairs: dict[str, tuple[Column, Column]]) -> DataFrame:
        entries = [
            F.when(
                ~old.eqNullSafe(new),
                F.struct(F.lit(name).alias("column_name"), old.cast("string").alias("old_value"), new.cast("string").alias("new_value")),
            )
            for name, (old, new) in repairs.items()
        ]
        changed = df.select(F.col(key).alias("row_id"), F.explode(F.array_compact(F.array(*entries))).alias("_e"))
        return changed.select(F.lit(table).alias("table_name"), "_e.column_name", "row_id", "_e.old_value", "_e.new_value")

    parts = [log(*repair) for repair in column_repairs(Tables(spark, base_dir))]
    return materialize(_union(parts), f"{job_folder(spark, 'repair_change_log', base_dir)}/log")


def _null_profile_sql() -> str:
    parts = []
    for table in PROFILE_TABLES:
        for f in RAW_TABLES[table].fields:
            blank = (
                f"count(*) FILTER (WHERE trim({f.name}, ' ') = '')"
                if f.dataType.simpleString() == "string"
                else "CAST(NULL AS BIGINT)"
            )
            parts.append(
                f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, count(*) AS row_count, "
                f"count(*) FILTER (WHERE {f.name} IS NULL) AS null_count, {blank} AS blank_count FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


COLUMN_NULL_PROFILE_SQL = _null_profile_sql()

REPAIR_CHANGE_COUNTS_SQL = """
WITH d AS (SELECT variant, arg_min(canonical, entry_no) AS canonical FROM city_variants GROUP BY variant),
ph AS (SELECT phone, CASE WHEN phone IS NULL OR phone = '' THEN 'unknown' ELSE phone END AS p FROM customers),
ph2 AS (SELECT phone, CASE WHEN length(regexp_replace(p, '[^0-9]', '', 'g')) >= 9
  THEN '+48' || right(regexp_replace(p, '[^0-9]', '', 'g'), 9) ELSE p END AS fixed FROM ph),
od AS (SELECT order_date, CASE
  WHEN regexp_matches(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z') THEN try_strptime(order_date, '%Y-%m-%d')::DATE
  WHEN regexp_matches(order_date, '^[0-9]{2}\\.[0-9]{2}\\.[0-9]{4}\\z') THEN try_strptime(order_date, '%d.%m.%Y')::DATE
  WHEN regexp_matches(order_date, '^[0-9]{2}/[0-9]{2}/[0-9]{4}\\z') THEN try_strptime(order_date, '%d/%m/%Y')::DATE END AS day
  FROM shop_orders)
SELECT 'customers' AS table_name, 'email' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE email IS DISTINCT FROM lower(trim(email, ' '))) AS changed FROM customers
UNION ALL SELECT 'customers', 'phone', count(*), count(*) FILTER (WHERE phone IS DISTINCT FROM fixed) FROM ph2
UNION ALL SELECT 'customers', 'postal_code', count(*), count(*) FILTER (WHERE postal_code IS NOT NULL
  AND NOT regexp_matches(postal_code, '^[0-9]{2}-[0-9]{3}\\z') AND postal_code <> 'do weryf') FROM customers
UNION ALL SELECT 'customers', 'city', count(*), count(*) FILTER (WHERE d.canonical IS NOT NULL AND d.canonical <> c.city)
  FROM customers c LEFT JOIN d ON lower(c.city) = d.variant
UNION ALL SELECT 'shop_orders', 'order_date', count(*), count(*) FILTER (WHERE day IS NOT NULL AND strftime(day, '%Y-%m-%d') <> order_date) FROM od
UNION ALL SELECT 'shop_orders', 'payment_method', count(*), count(*) FILTER (WHERE payment_method IS NOT NULL AND trim(payment_method, ' ') = '') FROM shop_orders
UNION ALL SELECT 'products', 'category', count(*), count(*) FILTER (WHERE CATEGORY_EXPR IS DISTINCT FROM category) FROM products
UNION ALL SELECT 'inventory', 'stock_quantity', count(*), count(*) FILTER (WHERE stock_quantity < 0) FROM inventory
UNION ALL SELECT 'inventory', 'warehouse_location', count(*), count(*) FILTER (WHERE warehouse_location <> trim(warehouse_location, ' ')) FROM inventory
""".replace("CATEGORY_EXPR", CATEGORY_SQL)


LOAD_RAW_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, count(*) FILTER (WHERE {schema.fieldNames()[0]} IS NULL) AS null_key_rows FROM {name}"
    for name, schema in RAW_TABLES.items()
)

APPROX_TOP_PRODUCTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, product_id) AS INTEGER) AS "rank", product_id, CAST(n AS DOUBLE) AS line_estimate
FROM (SELECT product_id, count(*) AS n FROM order_items WHERE product_id IS NOT NULL GROUP BY product_id)
ORDER BY n DESC, product_id LIMIT 20
"""
