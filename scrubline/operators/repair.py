"""Column repairs: each is a pure projection, so a repair never shuffles.

A repair returns a ``Column`` for the new value (for use inside one
``select`` with other repairs) and a ``DataFrame`` wrapper that replaces the
column in place. Values that a repair does not recognise are left as
stored; a NULL predicate leaves the value alone, as a SQL ``UPDATE`` would.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubline.functions.text import col_, digits_only, normal_form


def replace_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with column ``name`` replaced in place by ``value``."""
    return df.select(*[value.alias(c) if c == name else F.col(c) for c in df.columns])


def normalized_email(c: str | Column) -> Column:
    """Lower-cased and trimmed; NULL stays NULL, invalid addresses are not fixed."""
    return normal_form(c)


def filled(c: str | Column, value: str) -> Column:
    """NULL or exactly empty becomes ``value``; spaces-only text stays."""
    c = col_(c)
    return F.when(c.isNull() | (c == F.lit("")), F.lit(value)).otherwise(c)


def standardized_phone(c: str | Column, prefix: str = "+48", width: int = 9, sentinel: str = "unknown") -> Column:
    """Fill missing with ``sentinel``; with at least ``width`` digits, write prefix + last digits."""
    v = filled(c, sentinel)
    d = digits_only(v)
    return F.when(F.length(d) >= width, F.concat(F.lit(prefix), F.right(d, F.lit(width)))).otherwise(v)


def marked_if_not(c: str | Column, pattern: str, marker: str) -> Column:
    """Overwrite a non-NULL value not matching ``pattern`` with ``marker``."""
    c = col_(c)
    return F.when(~c.rlike(pattern), F.lit(marker)).otherwise(c)


def blank_to_null(c: str | Column) -> Column:
    """Empty-after-trimming becomes NULL; other values stay untrimmed."""
    c = col_(c)
    return F.when(F.trim(c) != F.lit(""), c)


def clamped_min(c: str | Column, floor: int = 0) -> Column:
    """Raise values below ``floor`` to it; NULL stays NULL (unlike ``greatest``)."""
    c = col_(c)
    return F.when(c < F.lit(floor), F.lit(floor).cast("int")).otherwise(c)


def mapped_by_literal(c: str | Column, mapping: Mapping[str, str], fold=normal_form) -> Column:
    """Replace a value whose folded form is a key of ``mapping``; others stay as stored."""
    c = col_(c)
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.when(c.isNotNull(), F.try_element_at(lookup, fold(c))), c)


def mapped_by_table(
    df: DataFrame, name: str, dictionary: DataFrame, key: str = "variant", value: str = "canonical", fold=F.lower
) -> DataFrame:
    """Replace ``name`` by the dictionary value of its folded form, if any.

    ``dictionary`` must be unique on ``key``.
    """
    d = dictionary.select(F.col(key).alias("_key"), F.col(value).alias("_value"))
    joined = df.join(d, fold(df[name]) == d["_key"], "left")
    return joined.select(*[F.coalesce(F.col("_value"), df[c]).alias(c) if c == name else df[c] for c in df.columns])


def flagged(predicate: Column, existing: Column | None = None) -> Column:
    """True where ``predicate`` holds; otherwise the existing flag, default False."""
    return F.when(F.coalesce(predicate, F.lit(False)), F.lit(True)).otherwise(
        F.coalesce(existing, F.lit(False)) if existing is not None else F.lit(False)
    )


# ---------------------------------------------------------------- DataFrame-level repairs


def normalize_email(df: DataFrame, col: str = "email") -> DataFrame:
    """Lower-case and trim ``col``; invalid addresses are not fixed."""
    return replace_column(df, col, normalized_email(col))


def trim_column(df: DataFrame, cols) -> DataFrame:
    """Trim spaces from each of ``cols`` (a name or a list of names)."""
    for c in [cols] if isinstance(cols, str) else cols:
        df = replace_column(df, c, F.trim(c))
    return df


def fill_missing(df: DataFrame, col: str, value: str = "unknown") -> DataFrame:
    """Replace a NULL or exactly empty value; spaces-only text stays."""
    return replace_column(df, col, filled(col, value))


def blank_to_null_column(df: DataFrame, col: str) -> DataFrame:
    """Turn values that are empty after trimming into NULL."""
    return replace_column(df, col, blank_to_null(col))


def normalize_phone(df: DataFrame, col: str = "phone", prefix: str = "+48", n: int = 9, sentinel: str = "unknown") -> DataFrame:
    """Fill missing phones, then write phones with at least ``n`` digits as prefix + last ``n``."""
    return replace_column(df, col, standardized_phone(col, prefix, n, sentinel))


def mark_invalid(df: DataFrame, col: str, pattern: str, marker: str = "do weryf") -> DataFrame:
    """Overwrite non-NULL values not matching ``pattern`` with ``marker``."""
    return replace_column(df, col, marked_if_not(col, pattern, marker))


def build_mapping(pairs: DataFrame, key: str = "variant", value: str = "canonical", position: str = "entry_no") -> DataFrame:
    """Keyed lookup table from ordered (key, value) entries; the first entry of a key wins."""
    return pairs.where(F.col(key).isNotNull()).groupBy(key).agg(F.min_by(value, position).alias(value))


def map_values(df: DataFrame, col: str, mapping: DataFrame, key: str = "variant", value: str = "canonical", fold=F.lower) -> DataFrame:
    """Replace ``col`` by the mapped value of its folded (untrimmed) form; others stay."""
    return mapped_by_table(df, col, mapping, key, value, fold)


# Polish capital letters and their lower-case forms, for folding with an ASCII-only lower().
POLISH_UPPER = "ĄĆĘŁŃÓŚŹŻ"
POLISH_LOWER = "ąćęłńóśźż"


def map_values_folded(df: DataFrame, col: str, mapping: DataFrame, key: str = "variant", value: str = "canonical") -> DataFrame:
    """``map_values`` after folding the Polish capitals to lower case; accents are kept."""
    return map_values(df, col, mapping, key, value, fold=lambda c: F.lower(F.translate(c, POLISH_UPPER, POLISH_LOWER)))


def canonicalize_categories(df: DataFrame, col: str, synonyms: Mapping[str, str]) -> DataFrame:
    """Map trimmed, lower-cased labels through ``synonyms`` in one projection; others stay."""
    return replace_column(df, col, mapped_by_literal(col, synonyms))


def normalize_dates(df: DataFrame, col: str) -> DataFrame:
    """Rewrite readable day-first date text (dd.MM.yyyy, dd/MM/yyyy) as ISO text; other text stays."""
    from scrubline.functions.dates import iso_text_of_store_day

    return replace_column(df, col, iso_text_of_store_day(col))


def cast_column(df: DataFrame, col: str, dtype: str, on_error: str = "fail") -> DataFrame:
    """Change a column's type; ``on_error='null'`` turns unconvertible values into NULL."""
    if on_error not in ("fail", "null"):
        raise ValueError("on_error must be 'fail' or 'null'")
    c = F.col(col)
    return replace_column(df, col, c.try_cast(dtype) if on_error == "null" else c.cast(dtype))


def flag_rows(df: DataFrame, flag: str, predicate: Column) -> DataFrame:
    """Add boolean ``flag`` (default False) if absent and set it where ``predicate`` holds; never clears it."""
    if flag in df.columns:
        return replace_column(df, flag, flagged(predicate, F.col(flag)))
    return df.withColumn(flag, flagged(predicate))


def clamp_min(df: DataFrame, col: str, floor: int = 0) -> DataFrame:
    """Raise values below ``floor`` to it; NULL stays NULL."""
    return replace_column(df, col, clamped_min(col, floor))
