"""Product jobs: name and value audits, category repair, price quartiles.

Categories are canonicalised with one literal map lookup on the trimmed,
lower-cased label, so the repair is a projection. Quartiles are exact and
computed from value counts per category (see ``operators.quantiles``).
Jobs take ``(spark, base_dir)``; ``*_SQL`` constants give the same result in
plain SQL over the raw tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubline.functions.text import name_form, normal_form
from scrubline.operators.audit import audit_rows
from scrubline.operators.profile import duplicate_groups
from scrubline.operators.quantiles import approx_group_quantiles, exact_group_quantiles, iqr_outliers
from scrubline.operators.repair import flagged, replace_column
from scrubline.operators.similarity import similar_text_pairs
from scrubline.plans import retail
from scrubline.plans.order_items import with_placeholder_product
from scrubline.sources.storage import job_folder, materialize, work_copy
from scrubline.sources.tables import Tables

# Canonical category in DuckDB, for the SQL statements below.
CATEGORY_SQL = """coalesce(CASE lower(trim(category, ' '))
  WHEN 'elektronika' THEN 'Elektronika' WHEN 'electronics' THEN 'Elektronika'
  WHEN 'moda damska' THEN 'Moda damska' WHEN 'women fashion' THEN 'Moda damska'
  WHEN 'uroda' THEN 'Uroda' WHEN 'beauty' THEN 'Uroda'
  WHEN 'moda męska' THEN 'Moda męska' WHEN 'dom i wnętrza' THEN 'Dom i wnętrza'
  WHEN 'sport' THEN 'Sport' WHEN 'dziecko' THEN 'Dziecko' WHEN 'akcesoria' THEN 'Akcesoria' END, category)"""


def with_canonical_categories(products: DataFrame) -> DataFrame:
    return replace_column(products, "category", retail.canonical_category("category"))


def product_name_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product names that are missing, padded or hold doubled spaces."""
    p = Tables(spark, base_dir).products
    return audit_rows(p, ["product_id", "product_name"], retail.product_name_rules())


PRODUCT_NAME_AUDIT_SQL = """
SELECT product_id, product_name, 'missing' AS rule FROM products WHERE product_name IS NULL OR trim(product_name, ' ') = ''
UNION ALL SELECT product_id, product_name, 'padded' FROM products WHERE product_name <> trim(product_name, ' ')
UNION ALL SELECT product_id, product_name, 'double_space' FROM products WHERE contains(product_name, '  ')
"""


def duplicate_product_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normal product names shared by several product rows."""
    p = Tables(spark, base_dir).products.where(F.col("product_name").isNotNull())
    return duplicate_groups(p, {"normal_name": normal_form("product_name")}, {"product_ids": F.col("product_id")})


DUPLICATE_PRODUCT_NAMES_SQL = """
SELECT lower(trim(product_name, ' ')) AS normal_name, count(*) AS row_count, count(DISTINCT product_id) AS product_ids
FROM products WHERE product_name IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""


def canonical_category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per (stored category, canonical category) pair."""
    p = Tables(spark, base_dir).products
    return p.groupBy(F.col("category").alias("raw_category"), retail.canonical_category("category").alias("canonical_category")).agg(
        F.count(F.lit(1)).alias("row_count")
    )


CANONICAL_CATEGORY_COUNTS_SQL = f"""
SELECT category AS raw_category, {CATEGORY_SQL} AS canonical_category, count(*) AS row_count FROM products GROUP BY 1, 2
"""


def price_quartiles(products: DataFrame, kind: str = "double") -> DataFrame:
    """Exact interpolated q1 and q3 of unit price per canonical category."""
    cat = products.select(retail.canonical_category("category").alias("category"), "unit_price")
    return exact_group_quantiles(cat, "category", "unit_price", [0.25, 0.75], ["q1", "q3"], kind)


def category_price_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact first and third price quartiles per canonical category."""
    return price_quartiles(Tables(spark, base_dir).products)


CATEGORY_PRICE_QUARTILES_SQL = f"""
SELECT {CATEGORY_SQL} AS category, quantile_cont(CAST(unit_price AS DOUBLE), 0.25) AS q1,
  quantile_cont(CAST(unit_price AS DOUBLE), 0.75) AS q3, count(unit_price) AS n
FROM products WHERE unit_price IS NOT NULL GROUP BY 1
"""


def category_price_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products priced outside 1.5 interquartile ranges of their category."""
    p = with_canonical_categories(Tables(spark, base_dir).products)
    q = price_quartiles(Tables(spark, base_dir).products, "decimal(20,6)")
    return iqr_outliers(p, "category", "unit_price", q).select("product_id", "product_name", "category", "unit_price")


CATEGORY_PRICE_OUTLIERS_SQL = f"""
WITH p AS (SELECT product_id, product_name, {CATEGORY_SQL} AS category, unit_price FROM products),
q AS (SELECT category, CAST(round(quantile_cont(CAST(unit_price AS DOUBLE), 0.25) * 400) AS BIGINT) AS q1,
  CAST(round(quantile_cont(CAST(unit_price AS DOUBLE), 0.75) * 400) AS BIGINT) AS q3 FROM p WHERE unit_price IS NOT NULL GROUP BY 1)
SELECT p.product_id, p.product_name, p.category, p.unit_price FROM p JOIN q ON p.category = q.category
WHERE 800 * p.unit_price < 2 * q.q1 - 3 * (q.q3 - q.q1) OR 800 * p.unit_price > 2 * q.q3 + 3 * (q.q3 - q.q1)
"""


def launch_date_audit(spark: SparkSession, base_dir: str, as_of: dt.date = retail.AS_OF) -> DataFrame:
    """Products with a NULL, pre-1990 or future launch date."""
    p = Tables(spark, base_dir).products
    return audit_rows(p, ["product_id", "launch_date"], retail.launch_rules(as_of))


LAUNCH_DATE_AUDIT_SQL = """
SELECT product_id, launch_date, 'null' AS rule FROM products WHERE launch_date IS NULL
UNION ALL SELECT product_id, launch_date, 'before_1990' FROM products WHERE launch_date < DATE '1990-01-01'
UNION ALL SELECT product_id, launch_date, 'future' FROM products WHERE launch_date > DATE '2026-08-19'
"""


def product_value_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products with NULL or non-positive price or cost, or a NULL active flag."""
    p = Tables(spark, base_dir).products
    return audit_rows(p, ["product_id", "unit_price", "unit_cost", "is_active"], retail.product_value_rules())


PRODUCT_VALUE_AUDIT_SQL = """
SELECT product_id, unit_price, unit_cost, is_active, 'null_price' AS rule FROM products WHERE unit_price IS NULL
UNION ALL SELECT product_id, unit_price, unit_cost, is_active, 'non_positive_price' FROM products WHERE unit_price <= 0
UNION ALL SELECT product_id, unit_price, unit_cost, is_active, 'null_cost' FROM products WHERE unit_cost IS NULL
UNION ALL SELECT product_id, unit_price, unit_cost, is_active, 'non_positive_cost' FROM products WHERE unit_cost <= 0
UNION ALL SELECT product_id, unit_price, unit_cost, is_active, 'null_active' FROM products WHERE is_active IS NULL
"""


def price_extremes(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most expensive and ``n`` cheapest priced product rows, ranked."""
    p = Tables(spark, base_dir).products.where(F.col("unit_price").isNotNull()).select("product_id", "product_name", "unit_price")
    tie = [F.col("product_id").asc_nulls_first(), F.col("product_name").asc_nulls_first()]
    ends = []
    for end, order in (("high", F.col("unit_price").desc()), ("low", F.col("unit_price").asc())):
        top = p.orderBy(order, *tie).limit(n)
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(order, *tie)).cast("int"))
        ends.append(ranked.select(F.lit(end).alias("end"), "rank", "product_id", "product_name", "unit_price"))
    return ends[0].unionByName(ends[1])


PRICE_EXTREMES_SQL = """
WITH h AS (SELECT product_id, product_name, unit_price,
    row_number() OVER (ORDER BY unit_price DESC, product_id NULLS FIRST, product_name NULLS FIRST) AS pos
  FROM products WHERE unit_price IS NOT NULL),
l AS (SELECT product_id, product_name, unit_price,
    row_number() OVER (ORDER BY unit_price ASC, product_id NULLS FIRST, product_name NULLS FIRST) AS pos
  FROM products WHERE unit_price IS NOT NULL)
SELECT 'high' AS "end", CAST(pos AS INTEGER) AS "rank", product_id, product_name, unit_price FROM h WHERE pos <= 20
UNION ALL SELECT 'low', CAST(pos AS INTEGER), product_id, product_name, unit_price FROM l WHERE pos <= 20
"""


def category_price_combinations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (canonical category, price) pairs, NULL counting as a value."""
    p = Tables(spark, base_dir).products
    return p.select(retail.canonical_category("category").alias("category"), "unit_price").distinct()


CATEGORY_PRICE_COMBINATIONS_SQL = f"SELECT DISTINCT {CATEGORY_SQL} AS category, unit_price FROM products"


def approx_category_price_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-based price quartiles per canonical category (rank error about n / 10000)."""
    p = Tables(spark, base_dir).products
    cat = p.select(retail.canonical_category("category").alias("category"), "unit_price")
    return approx_group_quantiles(cat, "category", "unit_price", [0.25, 0.75], ["q1", "q3"])


def near_duplicate_product_names(spark: SparkSession, base_dir: str, threshold: float = 0.8) -> DataFrame:
    """Product pairs whose names have a 3-shingle Jaccard index of at least ``threshold``."""
    p = Tables(spark, base_dir).products
    forms = p.select("product_id", name_form("product_name").alias("form")).where(
        F.col("product_id").isNotNull() & F.col("form").isNotNull() & (F.col("form") != F.lit(""))
    ).distinct()
    # Names are numbered, so that pairs are joined by numbers and not by texts.
    names = forms.select("form").distinct().withColumn("name", F.monotonically_increasing_id())
    names = work_copy(names, f"{job_folder(spark, 'near_duplicate_product_names', base_dir, threshold)}/names")
    pairs = similar_text_pairs(names, threshold, key="name")
    members = forms.join(names, "form")
    fa = members.select(F.col("product_id").alias("id_a"), F.col("name").alias("name_a"))
    fb = members.select(F.col("product_id").alias("id_b"), F.col("name").alias("name_b"))
    across = pairs.join(fa, "name_a").join(fb, "name_b").select("id_a", "id_b", "similarity")
    same = fa.join(fb, fa["name_a"] == fb["name_b"]).select("id_a", "id_b", F.lit(1.0).alias("similarity"))
    both = across.unionByName(same).where(F.col("id_a") != F.col("id_b"))
    ordered = both.select(
        F.least("id_a", "id_b").alias("product_id_a"), F.greatest("id_a", "id_b").alias("product_id_b"), "similarity"
    )
    return ordered.groupBy("product_id_a", "product_id_b").agg(F.max("similarity").alias("similarity"))


# ------------------------------------------------------------------ pipeline step


def clean_product_table(products: DataFrame) -> DataFrame:
    """Canonical categories, review flag for non-positive prices, placeholder row."""
    repaired = with_canonical_categories(products).withColumn("needs_review", flagged(F.col("unit_price") <= 0))
    return with_placeholder_product(repaired)


def clean_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned products, written under the job folder."""
    p = Tables(spark, base_dir).products
    folder = job_folder(spark, "clean_products", base_dir)
    return materialize(clean_product_table(p), f"{folder}/products")


CLEAN_PRODUCTS_SQL = f"""
SELECT product_id, product_name, {CATEGORY_SQL} AS category, brand, unit_price, unit_cost, launch_date, is_active,
  coalesce(unit_price <= 0, false) AS needs_review FROM products
UNION ALL SELECT -1, 'Produkt zarchiwizowany / brak danych', 'Nieznana', 'Nieznana', 0.00, 0.00, NULL, false, false
WHERE NOT EXISTS (SELECT 1 FROM products WHERE product_id = -1)
"""
