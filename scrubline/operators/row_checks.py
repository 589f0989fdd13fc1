"""Named row audits: each returns the rows of ``df`` that break one check.

These are the building blocks behind the store's rule sets, usable on any
table. Every check is a filter, so it is pushed towards the scan and never
shuffles. A row whose check evaluates to NULL is not returned, as in a SQL
``WHERE``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubline.functions.dates import ISO_SHAPE, completed_years, parse_iso_day, years_before
from scrubline.functions.text import (
    ALIAS_MARKER,
    EMAIL_PATTERN,
    NAME_ALLOWED_CLASS,
    POSTAL_PATTERN,
    digits_only,
    is_blank,
    is_missing,
    is_padded,
    normal_form,
)


def _any(preds: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a | b, preds)


def audit_nulls(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with a NULL in any of ``cols``."""
    return df.where(_any([F.col(c).isNull() for c in cols]))


def audit_blank(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with a value that is empty after trimming spaces (NULL is not blank)."""
    return df.where(_any([F.coalesce(is_blank(c), F.lit(False)) for c in cols]))


def audit_missing(df: DataFrame, col: str) -> DataFrame:
    """Rows whose value is NULL or blank."""
    return df.where(is_missing(col))


def audit_untrimmed(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with leading or trailing spaces in any of ``cols``."""
    return df.where(_any([F.coalesce(is_padded(c), F.lit(False)) for c in cols]))


def audit_double_spaces(df: DataFrame, col: str) -> DataFrame:
    """Rows whose value holds two consecutive spaces."""
    return df.where(F.col(col).contains("  "))


def audit_contains(df: DataFrame, cols: Sequence[str], pattern: str) -> DataFrame:
    """Rows where any of ``cols`` contains a match of ``pattern`` (digits in names, letters in phones)."""
    return df.where(_any([F.coalesce(F.col(c).rlike(pattern), F.lit(False)) for c in cols]))


def audit_charset(df: DataFrame, cols: Sequence[str], allowed: str = NAME_ALLOWED_CLASS) -> DataFrame:
    """Rows where any of ``cols`` holds a character outside the ``allowed`` character class."""
    return audit_contains(df, cols, f"[^{allowed}]")


def audit_email_format(df: DataFrame, col: str, pattern: str = EMAIL_PATTERN) -> DataFrame:
    """Rows with a non-NULL email not matching the whole-value pattern."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).rlike(pattern))


def audit_not_normalized(df: DataFrame, col: str, normalizer=normal_form) -> DataFrame:
    """Rows whose value differs from its normalised form."""
    return df.where(F.col(col) != normalizer(F.col(col)))


def extract_digits(df: DataFrame, col: str, out: str = "digits") -> DataFrame:
    """Non-NULL values beside their digits."""
    return df.where(F.col(col).isNotNull()).select(col, digits_only(col).alias(out))


def audit_digit_count(df: DataFrame, col: str, lo: int = 9, hi: int = 15) -> DataFrame:
    """Rows whose non-NULL value has a digit count outside [lo, hi]."""
    return df.where(F.col(col).isNotNull() & ~F.length(digits_only(col)).between(lo, hi))


def audit_phone_format(df: DataFrame, col: str, prefix: str = "+48", n: int = 9, skip: str = "unknown") -> DataFrame:
    """Rows whose phone is neither ``skip`` nor the prefix followed by ``n`` digits."""
    pattern = "^" + prefix.replace("+", r"\+") + f"[0-9]{{{n}}}\\z"
    c = F.col(col)
    return df.where(c.isNotNull() & (c != F.lit(skip)) & ~c.rlike(pattern))


def audit_postal_format(df: DataFrame, col: str, pattern: str = POSTAL_PATTERN) -> DataFrame:
    """Rows whose non-NULL postal code does not match ``pattern``."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).rlike(pattern))


def audit_date_format(df: DataFrame, col: str) -> DataFrame:
    """Rows whose non-NULL date text is not shaped YYYY-MM-DD (shape only)."""
    c = F.col(col).cast("string")
    return df.where(c.isNotNull() & ~c.rlike(ISO_SHAPE))


def audit_sentinel(df: DataFrame, col: str, value: str) -> DataFrame:
    """Rows holding the placeholder ``value``."""
    return df.where(F.col(col) == F.lit(value))


def audit_alias_marker(df: DataFrame, col: str, marker: str = ALIAS_MARKER) -> DataFrame:
    """Rows whose value contains the literal duplicate marker."""
    return df.where(F.col(col).contains(marker))


def audit_non_positive(df: DataFrame, col: str) -> DataFrame:
    """Rows with a value at or below zero."""
    return df.where(F.col(col) <= 0)


def audit_negative(df: DataFrame, col: str) -> DataFrame:
    """Rows with a value below zero."""
    return df.where(F.col(col) < 0)


def audit_date_bounds(df: DataFrame, col: str, lo: dt.date | None = None, hi: dt.date | None = None) -> DataFrame:
    """Rows with a date before ``lo`` or after ``hi``; the bounds themselves pass."""
    preds = []
    if lo is not None:
        preds.append(F.col(col) < F.lit(lo))
    if hi is not None:
        preds.append(F.col(col) > F.lit(hi))
    return df.where(_any(preds))


def age_in_years(df: DataFrame, col: str, as_of: dt.date, out: str = "age_years") -> DataFrame:
    """Rows with a non-NULL birth date and their completed years on ``as_of``, oldest first."""
    return df.where(F.col(col).isNotNull()).withColumn(out, completed_years(col, as_of)).orderBy(F.col(col).asc())


def audit_underage(df: DataFrame, col: str, as_of: dt.date, years: int = 18) -> DataFrame:
    """Rows of people younger than ``years`` on ``as_of`` (turning that age on the day passes)."""
    return df.where(F.col(col) > F.lit(years_before(as_of, years)))


def audit_required_if(df: DataFrame, col: str, condition: Column) -> DataFrame:
    """Rows where ``condition`` holds but ``col`` is NULL or blank."""
    return df.where(F.coalesce(condition, F.lit(False)) & is_missing(col))


def audit_required_unless(df: DataFrame, col: str, status_col: str, exempt: str) -> DataFrame:
    """Rows with NULL ``col`` whose status is set and is not ``exempt``."""
    return df.where(F.col(col).isNull() & (F.col(status_col) != F.lit(exempt)))


def audit_date_order(df: DataFrame, later: str, earlier: str) -> DataFrame:
    """Rows whose ISO-shaped, real ``later`` text date precedes ``earlier``."""
    return df.where(parse_iso_day(later) < F.col(earlier))


def audit_price_discount(df: DataFrame, price: str, discount: str) -> DataFrame:
    """Rows with a zero price and a discount under 100%."""
    return df.where((F.col(price) == 0) & (F.col(discount) < 100))


def violations(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where ``predicate`` holds."""
    return df.where(predicate)
