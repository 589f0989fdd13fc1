"""The store preset: constants, dictionaries and the rules of each table.

Operators in ``scrubline.operators`` know no table or column names; this
module binds them to the store's tables. Audits, violation counts and the
before/after report all take their predicates from here, so detection and
re-check cannot drift apart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubline.functions.dates import is_iso_shaped, parse_iso_day, years_before
from scrubline.functions.text import (
    ALIAS_MARKER,
    EMAIL_PATTERN,
    NAME_ALLOWED_CLASS,
    PHONE_PATTERN,
    POSTAL_PATTERN,
    digits_only,
    is_blank,
    is_missing,
    is_padded,
    normal_form,
)
from scrubline.operators.audit import Rule
from scrubline.operators.repair import mapped_by_literal

# Reference date of the cleaning run (ages, future dates, return dates).
AS_OF = dt.date(2026, 8, 19)

# Placeholder values written into repaired columns.
PHONE_SENTINEL = "unknown"
PHONE_PREFIX = "+48"
POSTAL_MARKER = "do weryf"
CANCELLED = "Cancelled"

# Trimmed, lower-cased category labels and the canonical category each means.
CATEGORY_SYNONYMS = {
    "elektronika": "Elektronika",
    "electronics": "Elektronika",
    "moda damska": "Moda damska",
    "women fashion": "Moda damska",
    "uroda": "Uroda",
    "beauty": "Uroda",
    "moda męska": "Moda męska",
    "dom i wnętrza": "Dom i wnętrza",
    "sport": "Sport",
    "dziecko": "Dziecko",
    "akcesoria": "Akcesoria",
}
CANONICAL_CATEGORIES = sorted(set(CATEGORY_SYNONYMS.values()))

# Product that order lines of unknown products are pointed at.
PLACEHOLDER_PRODUCT = {
    "product_id": -1,
    "product_name": "Produkt zarchiwizowany / brak danych",
    "category": "Nieznana",
    "brand": "Nieznana",
    "unit_price": "0.00",
    "unit_cost": "0.00",
    "launch_date": None,
    "is_active": False,
    "needs_review": False,
}


def canonical_category(c: str | Column = "category") -> Column:
    """Category mapped to one of the eight canonical labels; others as stored."""
    return mapped_by_literal(c, CATEGORY_SYNONYMS)


def placeholder_product(spark, schema) -> DataFrame:
    """One-row DataFrame of the placeholder product with ``schema``."""
    from decimal import Decimal

    row = {k: (Decimal(v) if k in ("unit_price", "unit_cost") else v) for k, v in PLACEHOLDER_PRODUCT.items()}
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields)], schema)


# ---------------------------------------------------------------- customers


def name_rules(name: str) -> list[Rule]:
    c = F.col(name)
    return [
        Rule("null", c.isNull()),
        Rule("blank", is_blank(c)),
        Rule("padded", is_padded(c)),
        Rule("digit", c.rlike("[0-9]")),
        Rule("bad_char", c.rlike(f"[^{NAME_ALLOWED_CLASS}]")),
    ]


def email_rules(name: str = "email") -> list[Rule]:
    c = F.col(name)
    return [
        Rule("missing", is_missing(c)),
        Rule("bad_format", c.isNotNull() & ~c.rlike(EMAIL_PATTERN)),
        Rule("padded", is_padded(c)),
        Rule("not_lower", c != F.lower(c)),
        Rule("alias", c.contains(ALIAS_MARKER)),
    ]


def phone_bad_format(c: Column) -> Column:
    return c.isNotNull() & (c != F.lit(PHONE_SENTINEL)) & ~c.rlike(PHONE_PATTERN)


def phone_rules(name: str = "phone") -> list[Rule]:
    c = F.col(name)
    d = digits_only(c)
    return [
        Rule("missing", c.isNull() | (c == F.lit(""))),
        Rule("letters", c.rlike("[A-Za-z]")),
        Rule("digit_count", c.isNotNull() & ~F.length(d).between(9, 15)),
        Rule("bad_format", phone_bad_format(c)),
    ]


def postal_bad(c: Column) -> Column:
    return c.isNotNull() & ~c.rlike(POSTAL_PATTERN)


def registration_rules() -> list[Rule]:
    reg, birth = F.col("registration_date"), F.col("birth_date")
    return [
        Rule("not_iso", reg.isNotNull() & ~is_iso_shaped(reg)),
        Rule("before_birth", parse_iso_day(reg) < birth),
    ]


def birth_rules(as_of: dt.date = AS_OF) -> list[Rule]:
    b = F.col("birth_date")
    return [
        Rule("before_1900", b < F.lit(dt.date(1900, 1, 1))),
        Rule("future", b > F.lit(as_of)),
        Rule("underage", b > F.lit(years_before(as_of, 18))),
    ]


def email_not_normal(c: Column) -> Column:
    return c.isNotNull() & (c != normal_form(c))


# ---------------------------------------------------------------- order lines


def quantity_rules() -> list[Rule]:
    q = F.col("quantity")
    return [Rule("null", q.isNull()), Rule("non_positive", q <= 0), Rule("negative", q < 0)]


def line_price_rules() -> list[Rule]:
    p, d = F.col("unit_price_at_order"), F.col("discount_pct")
    return [
        Rule("null_price", p.isNull()),
        Rule("non_positive_price", p <= 0),
        Rule("zero_price_partial_discount", (p == 0) & (d < 100)),
    ]


# ---------------------------------------------------------------- products


def product_name_rules() -> list[Rule]:
    n = F.col("product_name")
    return [
        Rule("missing", is_missing(n)),
        Rule("padded", n.isNotNull() & is_padded(n)),
        Rule("double_space", n.contains("  ")),
    ]


def launch_rules(as_of: dt.date = AS_OF) -> list[Rule]:
    d = F.col("launch_date")
    return [
        Rule("null", d.isNull()),
        Rule("before_1990", d < F.lit(dt.date(1990, 1, 1))),
        Rule("future", d > F.lit(as_of)),
    ]


def product_value_rules() -> list[Rule]:
    p, c = F.col("unit_price"), F.col("unit_cost")
    return [
        Rule("null_price", p.isNull()),
        Rule("non_positive_price", p <= 0),
        Rule("null_cost", c.isNull()),
        Rule("non_positive_cost", c <= 0),
        Rule("null_active", F.col("is_active").isNull()),
    ]


# ---------------------------------------------------------------- inventory


def inventory_rules() -> list[Rule]:
    s, w = F.col("stock_quantity"), F.col("warehouse_location")
    return [
        Rule("negative_stock", s < 0),
        Rule("null_stock", s.isNull()),
        Rule("padded_location", w.isNotNull() & is_padded(w)),
    ]
