"""Customer jobs: audits, column repairs, duplicate and alias merges, clusters.

Each public job takes ``(spark, base_dir)``, reads the raw tables under
``base_dir`` and returns a DataFrame. Reusable steps take and return
DataFrames so the cleaning pipeline can chain them. ``*_SQL`` constants state
the same results in plain SQL over the raw tables; the tests run them on
DuckDB and compare.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.functions.dates import completed_years
from scrubline.functions.text import (
    ALIAS_MARKER,
    POSTAL_PATTERN,
    digits_only,
    is_missing,
    normal_form,
    strip_all_alias_markers,
)
from scrubline.operators.audit import audit_columns, audit_rows
from scrubline.operators.dedupe import merge_duplicates, survivor_map
from scrubline.operators.graph import connected_components
from scrubline.operators.integrity import alias_map, chained_map, childless, remap_few, remap_foreign_key, splittable
from scrubline.operators.profile import duplicate_groups
from scrubline.operators.repair import build_mapping, marked_if_not, normalized_email, replace_column, standardized_phone
from scrubline.operators.similarity import within_one_edit
from scrubline.plans import retail
from scrubline.sources.storage import job_folder, materialize, work_copy
from scrubline.sources.tables import Tables

# ------------------------------------------------------------------ audits


def customer_name_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last names that are NULL, blank, padded, or hold digits or odd characters."""
    c = Tables(spark, base_dir).customers
    return audit_columns(c, ["customer_id"], ["first_name", "last_name"], retail.name_rules)


CUSTOMER_NAME_AUDIT_SQL = """
WITH n AS (
  SELECT customer_id, 'first_name' AS name_column, first_name AS value FROM customers
  UNION ALL SELECT customer_id, 'last_name', last_name FROM customers)
SELECT customer_id, name_column, value, 'null' AS rule FROM n WHERE value IS NULL
UNION ALL SELECT customer_id, name_column, value, 'blank' FROM n WHERE trim(value, ' ') = ''
UNION ALL SELECT customer_id, name_column, value, 'padded' FROM n WHERE value <> trim(value, ' ')
UNION ALL SELECT customer_id, name_column, value, 'digit' FROM n WHERE regexp_matches(value, '[0-9]')
UNION ALL SELECT customer_id, name_column, value, 'bad_char' FROM n
  WHERE regexp_matches(value, '[^A-Za-zĄĆĘŁŃÓŚŹŻąćęłńóśźżÀ-ÿ'' -]')
"""


def email_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Emails that are missing, malformed, padded, not lower case, or alias-marked."""
    c = Tables(spark, base_dir).customers
    return audit_rows(c, ["customer_id", "email"], retail.email_rules())


EMAIL_AUDIT_SQL = """
SELECT customer_id, email, 'missing' AS rule FROM customers WHERE email IS NULL OR trim(email, ' ') = ''
UNION ALL SELECT customer_id, email, 'bad_format' FROM customers
  WHERE email IS NOT NULL AND NOT regexp_matches(email, '^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{2,}\\z')
UNION ALL SELECT customer_id, email, 'padded' FROM customers WHERE email <> trim(email, ' ')
UNION ALL SELECT customer_id, email, 'not_lower' FROM customers WHERE email <> lower(email)
UNION ALL SELECT customer_id, email, 'alias' FROM customers WHERE contains(email, '_dup@')
"""


def phone_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Phones that are missing, hold letters, have an odd digit count or a bad format."""
    c = Tables(spark, base_dir).customers
    return audit_rows(c, ["customer_id", "phone", digits_only("phone").alias("digits")], retail.phone_rules())


PHONE_AUDIT_SQL = """
WITH p AS (SELECT customer_id, phone, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM customers)
SELECT customer_id, phone, digits, 'missing' AS rule FROM p WHERE phone IS NULL OR phone = ''
UNION ALL SELECT customer_id, phone, digits, 'letters' FROM p WHERE regexp_matches(phone, '[A-Za-z]')
UNION ALL SELECT customer_id, phone, digits, 'digit_count' FROM p
  WHERE phone IS NOT NULL AND length(digits) NOT BETWEEN 9 AND 15
UNION ALL SELECT customer_id, phone, digits, 'bad_format' FROM p
  WHERE phone IS NOT NULL AND phone <> 'unknown' AND NOT regexp_matches(phone, '^\\+48[0-9]{9}\\z')
"""


def postal_code_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postal codes not shaped NN-NNN (NULL is not reported)."""
    c = Tables(spark, base_dir).customers
    return c.where(retail.postal_bad(F.col("postal_code"))).select("customer_id", "postal_code")


POSTAL_CODE_AUDIT_SQL = """
SELECT customer_id, postal_code FROM customers
WHERE postal_code IS NOT NULL AND NOT regexp_matches(postal_code, '^[0-9]{2}-[0-9]{3}\\z')
"""


def registration_date_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registration dates not ISO-shaped, and ISO registrations before the birth date."""
    c = Tables(spark, base_dir).customers
    return audit_rows(c, ["customer_id", "registration_date", "birth_date"], retail.registration_rules())


REGISTRATION_DATE_AUDIT_SQL = """
SELECT customer_id, registration_date, birth_date, 'not_iso' AS rule FROM customers
  WHERE registration_date IS NOT NULL AND NOT regexp_matches(registration_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z')
UNION ALL SELECT customer_id, registration_date, birth_date, 'before_birth' FROM customers
  WHERE regexp_matches(registration_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z')
    AND try_strptime(registration_date, '%Y-%m-%d')::DATE < birth_date
"""


def birth_date_audit(spark: SparkSession, base_dir: str, as_of: dt.date = retail.AS_OF) -> DataFrame:
    """Birth dates before 1900, in the future, or of customers under 18 on ``as_of``."""
    c = Tables(spark, base_dir).customers
    return audit_rows(c, ["customer_id", "birth_date"], retail.birth_rules(as_of))


BIRTH_DATE_AUDIT_SQL = """
SELECT customer_id, birth_date, 'before_1900' AS rule FROM customers WHERE birth_date < DATE '1900-01-01'
UNION ALL SELECT customer_id, birth_date, 'future' FROM customers WHERE birth_date > DATE '2026-08-19'
UNION ALL SELECT customer_id, birth_date, 'underage' FROM customers WHERE birth_date > DATE '2008-08-19'
"""


def loyalty_members_without_email(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loyalty members whose email is NULL or blank."""
    c = Tables(spark, base_dir).customers
    return c.where(F.coalesce(F.col("loyalty_member"), F.lit(False)) & is_missing("email")).select("customer_id", "email")


LOYALTY_MEMBERS_WITHOUT_EMAIL_SQL = """
SELECT customer_id, email FROM customers
WHERE loyalty_member AND (email IS NULL OR trim(email, ' ') = '')
"""


def duplicate_emails(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normal emails shared by more than one customer row (NULL and empty are groups)."""
    c = Tables(spark, base_dir).customers
    return duplicate_groups(
        c, {"normal_email": normal_form("email")}, {"customer_ids": F.col("customer_id")}
    ).select("normal_email", "row_count", "customer_ids")


DUPLICATE_EMAILS_SQL = """
SELECT lower(trim(email, ' ')) AS normal_email, count(*) AS row_count, count(DISTINCT customer_id) AS customer_ids
FROM customers GROUP BY 1 HAVING count(*) > 1
"""


def sentinel_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows holding the unknown phone or the postal review marker."""
    c = Tables(spark, base_dir).customers
    hits = F.array_compact(
        F.array(
            F.when(F.col("phone") == F.lit(retail.PHONE_SENTINEL), F.struct(F.lit("phone").alias("column_name"), F.col("phone").alias("value"))),
            F.when(
                F.col("postal_code") == F.lit(retail.POSTAL_MARKER),
                F.struct(F.lit("postal_code").alias("column_name"), F.col("postal_code").alias("value")),
            ),
        )
    )
    return c.select("customer_id", F.explode(hits).alias("_h")).select("customer_id", "_h.column_name", "_h.value")


SENTINEL_VALUES_SQL = """
SELECT customer_id, 'phone' AS column_name, phone AS value FROM customers WHERE phone = 'unknown'
UNION ALL SELECT customer_id, 'postal_code', postal_code FROM customers WHERE postal_code = 'do weryf'
"""


def customer_ages(spark: SparkSession, base_dir: str, as_of: dt.date = retail.AS_OF) -> DataFrame:
    """Age in completed years on ``as_of`` for every row with a birth date, oldest first."""
    c = Tables(spark, base_dir).customers
    return (
        c.where(F.col("birth_date").isNotNull())
        .select("customer_id", "birth_date", completed_years("birth_date", as_of).alias("age_years"))
        .orderBy(F.col("birth_date").asc(), F.col("customer_id").asc())
    )


CUSTOMER_AGES_SQL = """
SELECT customer_id, birth_date,
  CAST(CASE WHEN birth_date <= DATE '2026-08-19'
    THEN 2026 - year(birth_date) - CASE WHEN 819 < month(birth_date) * 100 + day(birth_date) THEN 1 ELSE 0 END
    ELSE -(year(birth_date) - 2026 - CASE WHEN month(birth_date) * 100 + day(birth_date) < 819 THEN 1 ELSE 0 END)
  END AS INTEGER) AS age_years
FROM customers WHERE birth_date IS NOT NULL
"""

# ------------------------------------------------------------------ column repairs


def with_normal_emails(customers: DataFrame) -> DataFrame:
    return replace_column(customers, "email", normalized_email("email"))


def with_standard_phones(customers: DataFrame) -> DataFrame:
    return replace_column(
        customers, "phone", standardized_phone("phone", retail.PHONE_PREFIX, 9, retail.PHONE_SENTINEL)
    )


def with_marked_postal_codes(customers: DataFrame) -> DataFrame:
    return replace_column(customers, "postal_code", marked_if_not("postal_code", POSTAL_PATTERN, retail.POSTAL_MARKER))


def build_city_dictionary(variants: DataFrame) -> DataFrame:
    """Variant -> canonical town; the lowest entry number wins for a repeated variant."""
    return build_mapping(variants, "variant", "canonical", "entry_no")


def with_standard_cities(customers: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replace a city whose lower-cased, untrimmed text is a dictionary variant."""
    d = dictionary.select(F.col("variant").alias("_key"), F.col("canonical").alias("_value"))
    joined = customers.join(d, F.lower(customers["city"]) == d["_key"], "left")
    return joined.select(
        *[F.coalesce(F.col("_value"), customers[c]).alias(c) if c == "city" else customers[c] for c in customers.columns]
    )


def normalize_emails(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every email lower-cased and trimmed; one row per customer row."""
    return with_normal_emails(Tables(spark, base_dir).customers).select("customer_id", "email")


NORMALIZE_EMAILS_SQL = "SELECT customer_id, lower(trim(email, ' ')) AS email FROM customers"


def standardize_phones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing phones filled with the sentinel; 9+ digit phones rewritten as +48 and last nine."""
    return with_standard_phones(Tables(spark, base_dir).customers).select("customer_id", "phone")


STANDARDIZE_PHONES_SQL = """
WITH f AS (SELECT customer_id, CASE WHEN phone IS NULL OR phone = '' THEN 'unknown' ELSE phone END AS p FROM customers),
d AS (SELECT customer_id, p, regexp_replace(p, '[^0-9]', '', 'g') AS digits FROM f)
SELECT customer_id, CASE WHEN length(digits) >= 9 THEN '+48' || right(digits, 9) ELSE p END AS phone FROM d
"""


def mark_postal_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Malformed postal codes replaced by the review marker."""
    return with_marked_postal_codes(Tables(spark, base_dir).customers).select("customer_id", "postal_code")


MARK_POSTAL_CODES_SQL = """
SELECT customer_id,
  CASE WHEN postal_code IS NOT NULL AND NOT regexp_matches(postal_code, '^[0-9]{2}-[0-9]{3}\\z')
       THEN 'do weryf' ELSE postal_code END AS postal_code
FROM customers
"""


def city_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyed town dictionary built from the ordered variant list."""
    return build_city_dictionary(Tables(spark, base_dir).city_variants)


CITY_DICTIONARY_SQL = """
SELECT variant, arg_min(canonical, entry_no) AS canonical FROM city_variants
WHERE variant IS NOT NULL GROUP BY variant
"""


def standardize_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cities replaced by their canonical town when their lower-cased text is a variant."""
    t = Tables(spark, base_dir)
    return with_standard_cities(t.customers, build_city_dictionary(t.city_variants)).select("customer_id", "city")


STANDARDIZE_CITIES_SQL = """
WITH d AS (SELECT variant, arg_min(canonical, entry_no) AS canonical FROM city_variants GROUP BY variant)
SELECT c.customer_id, coalesce(d.canonical, c.city) AS city
FROM customers c LEFT JOIN d ON lower(c.city) = d.variant
"""

# ------------------------------------------------------------------ merges

# Survivor order inside an email group: registration text (code point order,
# NULLs last), then id. Keeping whole rows also needs every other column as a
# final tie-break (repeated ids with other content); results that depend only
# on ids leave it out, so the scan reads three columns instead of all.
def survivor_order(customers: DataFrame, whole_rows: bool = True) -> list:
    order = [F.col("registration_date").asc_nulls_last(), F.col("customer_id").asc_nulls_last()]
    if whole_rows:
        order += [F.col(c).asc_nulls_first() for c in customers.columns if c not in ("registration_date", "customer_id")]
    return order


def email_survivor_map(customers: DataFrame, email_expr=None) -> DataFrame:
    """old_customer_id -> new_customer_id within each non-NULL normal email."""
    keyed = customers.withColumn("_email", email_expr if email_expr is not None else normal_form("email"))
    m = survivor_map(keyed, "customer_id", "_email", survivor_order(customers, whole_rows=False))
    return m.select(
        F.col("old_id").alias("old_customer_id"), F.col("new_id").alias("new_customer_id"), F.col("_email").alias("normal_email")
    )


def merge_by_email(
    customers: DataFrame, orders: DataFrame, email_expr=None, whole_rows: bool = True, work: str | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Keep the rank-1 row per normal email and move the others' orders to it.

    Returns (survivors with ``_email``, remapped orders, id map). The NULL-email
    group also keeps only its survivor; its other members' orders are not
    moved (they become orphans), as the cleaning rules require. Groups are ranked
    once; the id map joins every member to its group's survivor.
    """
    key = email_expr if email_expr is not None else normal_form("email")
    kept, moved, id_map = merge_duplicates(customers, orders, "customer_id", key, survivor_order(customers, whole_rows), work=work)
    id_map = id_map.select(
        F.col("old_id").alias("old_customer_id"), F.col("new_id").alias("new_customer_id"), F.col("_key").alias("normal_email")
    )
    return kept.withColumnRenamed("_key", "_email"), moved, id_map


def customer_survivor_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each duplicate customer id mapped to the survivor of its email group."""
    return email_survivor_map(Tables(spark, base_dir).customers)


CUSTOMER_SURVIVOR_MAP_SQL = """
WITH r AS (
  SELECT customer_id, lower(trim(email, ' ')) AS normal_email,
    row_number() OVER (PARTITION BY lower(trim(email, ' '))
                       ORDER BY registration_date ASC NULLS LAST, customer_id ASC) AS rn
  FROM customers),
s AS (SELECT normal_email, customer_id AS new_customer_id FROM r WHERE rn = 1)
SELECT r.customer_id AS old_customer_id, min(s.new_customer_id) AS new_customer_id,
       arg_min(r.normal_email, (s.new_customer_id, r.normal_email)) AS normal_email
FROM r JOIN s ON r.normal_email = s.normal_email
WHERE r.rn > 1 AND r.customer_id <> s.new_customer_id AND r.customer_id IS NOT NULL
GROUP BY r.customer_id
"""


def merge_duplicate_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Survivor per email group with its group size and the orders it owns after the merge.

    Writes the merged customers (customer columns only) and the remapped
    orders under the job folder.
    """
    t = Tables(spark, base_dir)
    customers = t.customers
    kept, moved, _ = merge_by_email(customers, t.shop_orders)
    folder = job_folder(spark, "merge_duplicate_customers", base_dir)
    kept = materialize(kept.drop("_email"), f"{folder}/customers").withColumn("_email", normal_form("email"))
    moved = materialize(moved, f"{folder}/orders")
    sizes = customers.groupBy(normal_form("email").alias("_g")).agg(F.count(F.lit(1)).alias("group_rows"))
    owned = moved.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders_owned"))
    out = kept.join(sizes, kept["_email"].eqNullSafe(sizes["_g"]), "inner").join(owned, "customer_id", "left")
    return out.select(
        "customer_id",
        F.col("_email").alias("normal_email"),
        "group_rows",
        F.coalesce(F.col("orders_owned"), F.lit(0)).cast("bigint").alias("orders_owned"),
    )


_RANKED_CUSTOMERS_SQL = """
  SELECT *, lower(trim(email, ' ')) AS normal_email,
    row_number() OVER (PARTITION BY lower(trim(email, ' '))
                       ORDER BY registration_date ASC NULLS LAST, customer_id ASC) AS rn
  FROM customers"""

_SURVIVOR_MAP_SQL = f"""
r AS ({_RANKED_CUSTOMERS_SQL}),
s AS (SELECT normal_email, customer_id AS new_id FROM r WHERE rn = 1),
m AS (SELECT r.customer_id AS old_id, min(s.new_id) AS new_id FROM r JOIN s ON r.normal_email = s.normal_email
      WHERE r.rn > 1 AND r.customer_id <> s.new_id GROUP BY r.customer_id),
o AS (SELECT shop_orders.order_id, coalesce(m.new_id, shop_orders.customer_id) AS customer_id
      FROM shop_orders LEFT JOIN m ON shop_orders.customer_id = m.old_id)"""

MERGE_DUPLICATE_CUSTOMERS_SQL = f"""
WITH {_SURVIVOR_MAP_SQL},
g AS (SELECT normal_email, count(*) AS group_rows FROM r GROUP BY normal_email),
w AS (SELECT customer_id, count(*) AS orders_owned FROM o WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT s.new_id AS customer_id, s.normal_email, g.group_rows, coalesce(w.orders_owned, 0) AS orders_owned
FROM s JOIN g ON s.normal_email IS NOT DISTINCT FROM g.normal_email LEFT JOIN w ON w.customer_id = s.new_id
"""


def orders_per_surviving_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct orders owned by each surviving customer after the email merge."""
    t = Tables(spark, base_dir)
    kept, moved, _ = merge_by_email(t.customers, t.shop_orders, whole_rows=False)
    survivors = kept.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    counts = (
        moved.where(F.col("customer_id").isNotNull() & F.col("order_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count_distinct("order_id").alias("order_count"))
    )
    return survivors.join(counts, "customer_id", "left").select(
        "customer_id", F.coalesce(F.col("order_count"), F.lit(0)).cast("bigint").alias("order_count")
    )


ORDERS_PER_SURVIVING_CUSTOMER_SQL = f"""
WITH {_SURVIVOR_MAP_SQL},
w AS (SELECT customer_id, count(DISTINCT order_id) AS n FROM o WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT DISTINCT s.new_id AS customer_id, coalesce(w.n, 0) AS order_count
FROM s LEFT JOIN w ON w.customer_id = s.new_id WHERE s.new_id IS NOT NULL
"""


def alias_pairs(customers: DataFrame, email_expr=None) -> DataFrame:
    """alias_customer_id -> original_customer_id, one hop, smallest original id."""
    e = email_expr if email_expr is not None else normal_form("email")
    keyed = customers.select("customer_id", e.alias("_email")).where(F.col("customer_id").isNotNull())
    return alias_map(keyed, "customer_id", "_email", ALIAS_MARKER, "@").select(
        F.col("alias_id").alias("alias_customer_id"), F.col("original_id").alias("original_customer_id")
    )


def alias_customer_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each _dup alias customer mapped to the holder of the unmarked address (one hop)."""
    return alias_pairs(Tables(spark, base_dir).customers)


_ALIAS_PAIRS_SQL = """
k AS (SELECT customer_id, lower(trim(email, ' ')) AS e FROM customers WHERE email IS NOT NULL),
a AS (SELECT customer_id AS alias_customer_id, replace(e, '_dup@', '@') AS target FROM k WHERE contains(e, '_dup@')),
p AS (SELECT a.alias_customer_id, min(k.customer_id) AS original_customer_id
      FROM a JOIN k ON a.target = k.e WHERE k.customer_id <> a.alias_customer_id GROUP BY a.alias_customer_id)"""

ALIAS_CUSTOMER_MAP_SQL = f"WITH {_ALIAS_PAIRS_SQL} SELECT * FROM p"


def merge_aliases(
    customers: DataFrame, orders: DataFrame, email_expr=None, work: str | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Move orders of matched aliases to their original and drop the aliases' rows.

    With ``work``, the pairs of alias and original are written there once,
    since all three outputs build on them.
    """
    pairs = alias_pairs(customers, email_expr)
    if work is not None:
        pairs = work_copy(pairs, work)
    moved = remap_foreign_key(orders, "customer_id", pairs, "alias_customer_id", "original_customer_id")
    kept = customers.join(pairs.select(F.col("alias_customer_id").alias("_a")), F.col("customer_id") == F.col("_a"), "left_anti")
    return kept, moved, pairs


def merge_alias_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matched aliases with their original and the number of orders moved.

    Writes the customers without matched aliases and the remapped orders.
    """
    t = Tables(spark, base_dir)
    orders = t.shop_orders
    kept, moved, pairs = merge_aliases(t.customers, orders)
    folder = job_folder(spark, "merge_alias_customers", base_dir)
    materialize(kept, f"{folder}/customers")
    materialize(moved, f"{folder}/orders")
    per_alias = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders_moved"))
    out = pairs.join(per_alias, pairs["alias_customer_id"] == per_alias["customer_id"], "left")
    return out.select(
        "alias_customer_id", "original_customer_id", F.coalesce(F.col("orders_moved"), F.lit(0)).cast("bigint").alias("orders_moved")
    )


MERGE_ALIAS_CUSTOMERS_SQL = f"""
WITH {_ALIAS_PAIRS_SQL}
SELECT p.alias_customer_id, p.original_customer_id,
  (SELECT count(*) FROM shop_orders o WHERE o.customer_id = p.alias_customer_id) AS orders_moved
FROM p
"""


def resolve_alias_chains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alias chains of any length followed to the customer holding the unmarked address."""
    c = Tables(spark, base_dir).customers
    keyed = c.select("customer_id", normal_form("email").alias("_email")).where(
        F.col("_email").isNotNull() & F.col("customer_id").isNotNull()
    )
    aliases = keyed.where(F.col("_email").contains(ALIAS_MARKER))
    markers = (F.length(F.regexp_extract("_email", r"((_dup)+)@", 1)) / F.lit(4)).cast("int")
    steps = aliases.select(
        F.col("customer_id").alias("alias_customer_id"),
        F.explode(F.sequence(F.lit(1), markers)).alias("hops"),
        "_email",
    ).select(
        "alias_customer_id",
        "_email",
        "hops",
        F.regexp_replace("_email", F.concat(F.lit("(_dup){"), F.col("hops").cast("string"), F.lit("}@")), F.lit("@")).alias("_addr"),
    )
    holders = keyed.groupBy(F.col("_email").alias("_addr")).agg(
        F.min("customer_id").alias("_low"), F.max("customer_id").alias("_high")
    )
    # The root is the held address nearest to the unmarked one, whoever holds it.
    roots = steps.join(holders, "_addr").groupBy("alias_customer_id", "_email").agg(
        F.max(F.struct("hops", "_addr", "_low", "_high")).alias("_r")
    )
    roots = roots.select("alias_customer_id", "_r.*").where((F.col("_low") != F.col("alias_customer_id")) | (F.col("_high") != F.col("_low")))
    # The alias may hold the root itself, beside others.
    others = keyed.select(F.col("customer_id").alias("_holder"), F.col("_email").alias("_addr")).distinct()
    own = roots.where(F.col("_low") == F.col("alias_customer_id")).join(others, "_addr").where(F.col("_holder") != F.col("alias_customer_id"))
    found = roots.where(F.col("_low") != F.col("alias_customer_id")).select("alias_customer_id", "hops", F.col("_low").alias("_holder"))
    found = found.unionByName(own.select("alias_customer_id", "hops", "_holder"))
    best = found.groupBy("alias_customer_id").agg(
        F.min(F.struct((-F.col("hops")).alias("neg_hops"), F.col("_holder").alias("holder"))).alias("_b")
    )
    return best.select(
        "alias_customer_id", F.col("_b.holder").alias("root_customer_id"), (-F.col("_b.neg_hops")).cast("int").alias("hops")
    )


def customer_identity_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer ids grouped into people through shared normal emails or phones."""
    c = Tables(spark, base_dir).customers.where(F.col("customer_id").isNotNull())
    email_key = strip_all_alias_markers(normal_form("email"))
    d = digits_only("phone")
    phone_key = F.when(F.length(d) >= 9, F.right(d, F.lit(9)))
    keys = c.select(
        F.col("customer_id").alias("id"),
        F.array_compact(
            F.array(
                F.when(email_key != F.lit(""), F.concat(F.lit("e:"), email_key)),
                F.when(phone_key.isNotNull(), F.concat(F.lit("p:"), phone_key)),
            )
        ).alias("_keys"),
    )
    edges = keys.select("id", F.explode("_keys").alias("key"))
    nodes = c.select(F.col("customer_id").alias("id")).distinct()
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy(*splittable("component")).agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes.drop("_part"), "component").select(
        F.col("id").alias("customer_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def fuzzy_city_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canonical towns within one edit of city values that the dictionary leaves unmatched."""
    t = Tables(spark, base_dir)
    customers, variants = t.customers, t.city_variants
    dictionary = build_city_dictionary(variants)
    canon = variants.select("canonical").where(F.col("canonical").isNotNull()).distinct()
    cities = customers.where(F.col("city").isNotNull()).groupBy("city").agg(F.count(F.lit(1)).alias("rows"))
    matched = dictionary.select(F.col("variant").alias("_v"))
    unmatched = cities.join(matched, F.lower(cities["city"]) == matched["_v"], "left_anti").join(
        canon, cities["city"] == canon["canonical"], "left_anti"
    )
    left = unmatched.select("city", "rows", normal_form("city").alias("_form"))
    right = canon.select("canonical", F.lower("canonical").alias("_canon_form"))
    near = within_one_edit(left, "_form", right, "_canon_form")
    best = near.groupBy("city", "rows").agg(
        F.min(F.struct(F.col("distance"), F.col("canonical"))).alias("_b")
    )
    return best.select("city", F.col("_b.canonical").alias("suggestion"), F.col("_b.distance").cast("int").alias("distance"), F.col("rows").cast("bigint"))


def customers_without_orders(spark: SparkSession, base_dir: str, view_name: str | None = "customers_without_orders") -> DataFrame:
    """Customers whose id appears on no order; published as a temporary view."""
    t = Tables(spark, base_dir)
    segment = childless(t.customers, "customer_id", t.shop_orders, "customer_id")
    if view_name:
        segment.createOrReplaceTempView(view_name)
    return segment


CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT * FROM customers c WHERE customer_id IS NOT NULL
AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = c.customer_id)
"""

# ------------------------------------------------------------------ pipeline step


def clean_customer_tables(
    customers: DataFrame, orders: DataFrame, variants: DataFrame, work: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Column repairs, then email merge, then alias merge.

    Returns (clean customers, orders remapped to surviving customers, town dictionary).
    The customers left after the email merge and the pairs of alias and
    original are written to ``work`` once, and so is the map of merged ids.
    """
    dictionary = build_city_dictionary(variants)
    repaired = with_marked_postal_codes(with_standard_cities(with_standard_phones(with_normal_emails(customers)), dictionary))
    email = F.col("email")
    kept, _, by_email = merge_by_email(repaired, orders, email_expr=email, work=f"{work}/merged_by_email")
    kept, _, by_alias = merge_aliases(kept.drop("_email"), orders, email_expr=email, work=f"{work}/aliases")
    return kept, remap_few(orders, "customer_id", work_copy(chained_map(by_email, by_alias), f"{work}/merged_ids")), dictionary


def clean_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned customers; also writes them, the remapped orders and the town dictionary."""
    t = Tables(spark, base_dir)
    folder = job_folder(spark, "clean_customers", base_dir)
    kept, moved, dictionary = clean_customer_tables(t.customers, t.shop_orders, t.city_variants, f"{folder}/work")
    kept = materialize(kept, f"{folder}/customers")
    materialize(moved, f"{folder}/orders")
    materialize(dictionary, f"{folder}/city_dictionary")
    return kept


CLEAN_CUSTOMERS_SQL = """
WITH d AS (SELECT variant, arg_min(canonical, entry_no) AS canonical FROM city_variants GROUP BY variant),
f AS (SELECT c.*, CASE WHEN phone IS NULL OR phone = '' THEN 'unknown' ELSE phone END AS p, d.canonical
      FROM customers c LEFT JOIN d ON lower(c.city) = d.variant),
r AS (
  SELECT customer_id, first_name, last_name, lower(trim(email, ' ')) AS email,
    CASE WHEN length(regexp_replace(p, '[^0-9]', '', 'g')) >= 9 THEN '+48' || right(regexp_replace(p, '[^0-9]', '', 'g'), 9)
         ELSE p END AS phone,
    coalesce(canonical, city) AS city,
    CASE WHEN postal_code IS NOT NULL AND NOT regexp_matches(postal_code, '^[0-9]{2}-[0-9]{3}\\z') THEN 'do weryf'
         ELSE postal_code END AS postal_code,
    registration_date, birth_date, marketing_channel, loyalty_member
  FROM f),
k AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY email ORDER BY registration_date ASC NULLS LAST,
    customer_id ASC NULLS LAST, first_name NULLS FIRST, last_name NULLS FIRST, email NULLS FIRST, phone NULLS FIRST,
    city NULLS FIRST, postal_code NULLS FIRST, birth_date NULLS FIRST, marketing_channel NULLS FIRST,
    loyalty_member NULLS FIRST) AS rn FROM r) WHERE rn = 1),
a AS (SELECT DISTINCT k1.customer_id AS alias_id FROM k k1 JOIN k k2 ON replace(k1.email, '_dup@', '@') = k2.email
      WHERE contains(k1.email, '_dup@') AND k2.customer_id <> k1.customer_id)
SELECT * FROM k WHERE customer_id NOT IN (SELECT alias_id FROM a)
"""

RESOLVE_ALIAS_CHAINS_SQL = """
WITH k AS (SELECT DISTINCT customer_id, lower(trim(email, ' ')) AS e FROM customers
           WHERE email IS NOT NULL AND customer_id IS NOT NULL),
a AS (SELECT customer_id AS alias_id, e AS address,
        regexp_extract(e, '^(.*?)((?:_dup)+)@(.*)$', 1) AS head,
        length(regexp_extract(e, '^(.*?)((?:_dup)+)@(.*)$', 2)) // 4 AS markers,
        regexp_extract(e, '^(.*?)((?:_dup)+)@(.*)$', 3) AS tail
      FROM k WHERE contains(e, '_dup@')),
s AS (SELECT alias_id, address, h AS hops, head || repeat('_dup', markers - h) || '@' || tail AS addr
      FROM a, LATERAL (SELECT unnest(range(1, markers + 1)) AS h)),
top AS (SELECT s.alias_id, s.address, max(s.hops) AS hops FROM s JOIN k ON k.e = s.addr GROUP BY ALL),
held AS (SELECT s.alias_id, s.hops, k.customer_id AS holder FROM s JOIN top USING (alias_id, address, hops)
         JOIN k ON k.e = s.addr WHERE k.customer_id <> s.alias_id),
best AS (SELECT alias_id, max(hops) AS hops FROM held GROUP BY alias_id)
SELECT b.alias_id AS alias_customer_id, min(h.holder) AS root_customer_id, CAST(b.hops AS INTEGER) AS hops
FROM best b JOIN held h ON h.alias_id = b.alias_id AND h.hops = b.hops GROUP BY b.alias_id, b.hops
"""
