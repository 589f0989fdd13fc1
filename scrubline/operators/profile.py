"""Column profiles: domains, repeats, spelling variants, NULL counts, ranges.

Each profile reads its table once. Several columns are handled by turning
each row into (column, value) pairs with one ``explode`` and grouping by the
pair, which costs one shuffle with map-side partial aggregation, so a hot
value (one city holding a fifth of the rows) is combined before it moves.
Whole-table statistics are a single ``agg`` with no shuffle of rows at all.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

from scrubline.functions.text import is_blank, normal_form


def text_form(df: DataFrame, name: str) -> Column:
    """Text of a value: strings as stored, numbers in decimal (decimals keep their scale), booleans true/false."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, StringType):
        return c
    if isinstance(dtype, BooleanType):
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    return c.cast("string")


def _pairs(df: DataFrame, table: str, columns: Sequence[str], value_of) -> DataFrame:
    pairs = F.explode(
        F.array(*[F.struct(F.lit(name).alias("column_name"), value_of(name).alias("value")) for name in columns])
    )
    return df.select(pairs.alias("_p")).select(F.lit(table).alias("table_name"), "_p.column_name", "_p.value")


def value_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Rows per stored value of each column, NULL being one value.

    Columns: table_name, column_name, value (text form), row_count.
    """
    pairs = _pairs(df, table, columns, lambda n: text_form(df, n))
    return pairs.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))


def duplicate_groups(df: DataFrame, keys: dict[str, Column], count_distinct: dict[str, Column] | None = None) -> DataFrame:
    """Groups of more than one row under the given key expressions.

    NULL keys group together. ``row_count`` counts rows, repeats included;
    each ``count_distinct`` entry counts distinct non-NULL values in the group.
    """
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for name, expr in (count_distinct or {}).items():
        aggs.append(F.count_distinct(expr).alias(name))
    grouped = df.groupBy(*[expr.alias(name) for name, expr in keys.items()]).agg(*aggs)
    return grouped.where(F.col("row_count") > 1)


def spelling_variants(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Normal forms with more than one stored spelling, per column.

    Columns: table_name, column_name, normal_form, spellings, row_count.
    NULL values are ignored.
    """
    pairs = _pairs(df, table, columns, lambda n: F.col(n)).where(F.col("value").isNotNull())
    per_spelling = pairs.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    per_form = per_spelling.groupBy("table_name", "column_name", normal_form("value").alias("normal_form")).agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("n").alias("row_count")
    )
    return per_form.where(F.col("spellings") > 1)


def null_profile(df: DataFrame, table: str) -> DataFrame:
    """NULL and blank counts for every column in one pass.

    Columns: table_name, column_name, row_count, null_count, blank_count
    (blank_count is NULL for non-string columns).
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n{i}"))
        if isinstance(f.dataType, StringType):
            aggs.append(F.count_if(F.coalesce(is_blank(f.name), F.lit(False))).alias(f"b{i}"))
    counts = df.agg(*aggs)
    entries = []
    for i, f in enumerate(fields):
        blank = F.col(f"b{i}") if isinstance(f.dataType, StringType) else F.lit(None).cast("bigint")
        entries.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col("_rows").alias("row_count"),
                F.col(f"n{i}").alias("null_count"),
                blank.alias("blank_count"),
            )
        )
    return counts.select(F.explode(F.array(*entries)).alias("_e")).select(
        F.lit(table).alias("table_name"), "_e.column_name", "_e.row_count", "_e.null_count", "_e.blank_count"
    )


def range_summary(df: DataFrame, table: str, columns: Sequence[str], mean: bool = True) -> DataFrame:
    """Count, minimum, maximum (and mean as double) of non-NULL values per column, one pass.

    Columns: table_name, column_name, non_null, min_value, max_value[, mean_value].
    """
    aggs = []
    for i, name in enumerate(columns):
        aggs += [F.count(name).alias(f"n{i}"), F.min(name).alias(f"lo{i}"), F.max(name).alias(f"hi{i}")]
        if mean:
            aggs.append(F.avg(F.col(name).cast("double")).alias(f"m{i}"))
    stats = df.agg(*aggs)
    entries = []
    for i, name in enumerate(columns):
        fields = [
            F.lit(name).alias("column_name"),
            F.col(f"n{i}").alias("non_null"),
            F.col(f"lo{i}").alias("min_value"),
            F.col(f"hi{i}").alias("max_value"),
        ]
        if mean:
            fields.append(F.col(f"m{i}").alias("mean_value"))
        entries.append(F.struct(*fields))
    out = ["_e.column_name", "_e.non_null", "_e.min_value", "_e.max_value"] + (["_e.mean_value"] if mean else [])
    return stats.select(F.explode(F.array(*entries)).alias("_e")).select(F.lit(table).alias("table_name"), *out)


def distinct_estimates(df: DataFrame, table: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL values per column.

    Values are turned into (column, text) pairs and one sketch is kept per
    column name, so the aggregation buffer holds one sketch per group rather
    than one per column in a single very wide row. Text forms preserve
    distinctness for every column type used here.
    Columns: table_name, column_name, distinct_estimate (double).
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(n).cast("string").alias("value")) for n in df.columns])
    )
    est = df.select(pairs.alias("_p")).groupBy(F.col("_p.column_name").alias("column_name")).agg(
        F.approx_count_distinct("_p.value", rsd).cast("double").alias("distinct_estimate")
    )
    names = df.sparkSession.createDataFrame([(n,) for n in df.columns], "column_name string")
    return names.join(est, "column_name", "left").select(
        F.lit(table).alias("table_name"), "column_name", F.coalesce("distinct_estimate", F.lit(0.0)).alias("distinct_estimate")
    )


def encoding_profile(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Distinct stored values with their UTF-8 bytes in hex and row counts."""
    from scrubline.functions.text import utf8_hex

    counts = value_counts(df, table, columns)
    return counts.select("table_name", "column_name", "value", utf8_hex("value").alias("hex"), "row_count")


#: Characters that take no room on screen.
UNSEEN = "\u200b\u200c\u200d\u2060\ufeff"

#: Cyrillic letters, each above the Latin letter that it looks like.
CYRILLIC = "АВЕКМНОРСТХаеорсухіј"
LATIN = "ABEKMHOPCTXaeopcyxij"


def _decomposed(values: Column) -> Column:
    """Texts with every accent as a character of its own."""

    @F.pandas_udf("string")
    def decompose(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: text and unicodedata.normalize("NFD", text))

    return decompose(values)


def look_alikes(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Stored values that look like another value of their column, with the one that most rows use.

    Two values look alike if they differ only in how accents are composed, in
    characters that take no room, in the kind of their white space, in padding
    or in Cyrillic for Latin letters. Case can be seen, so it counts. NULL is
    left out. Texts are compared once per distinct value, not once per row.
    """
    counts = value_counts(df, table, columns).where("value is not null")
    seen = F.translate(F.regexp_replace(_decomposed(F.col("value")), f"[{UNSEEN}]", ""), CYRILLIC, LATIN)
    seen = F.trim(F.regexp_replace(seen, r"[\t\p{Zs}]", " "))
    groups = Window.partitionBy("table_name", "column_name", "_seen")
    usual = F.min(F.struct(-F.col("row_count"), "value")).over(groups)["value"]
    named = counts.withColumn("_seen", seen).withColumn("usual_spelling", usual).withColumn("_spellings", F.count(F.lit(1)).over(groups))
    return named.where("_spellings > 1").select("table_name", "column_name", "value", "usual_spelling", "row_count")


def count_missing(df: DataFrame, col: str, trim: bool = True) -> DataFrame:
    """Number of NULL or empty values (empty after trimming when ``trim``): column missing."""
    c = F.col(col)
    empty = (F.trim(c) if trim else c) == F.lit("")
    return df.agg(F.count_if(c.isNull() | F.coalesce(empty, F.lit(False))).alias("missing"))


def count_violations(df: DataFrame, predicate: Column) -> DataFrame:
    """Number of rows where ``predicate`` holds: column violations."""
    return df.agg(F.count_if(F.coalesce(predicate, F.lit(False))).alias("violations"))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """The column's domain, NULL included."""
    return df.select(col).distinct()


def distinct_combinations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct value combinations, sorted with NULLs last."""
    return df.select(*cols).distinct().orderBy(*[F.col(c).asc_nulls_last() for c in cols])


def child_counts(df: DataFrame, fk: str) -> DataFrame:
    """Rows per non-NULL foreign key, largest first: columns fk, count."""
    return df.where(F.col(fk).isNotNull()).groupBy(fk).count().orderBy(F.col("count").desc(), F.col(fk).asc())


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values held by more than one row: columns key, count."""
    return df.groupBy(key).count().where(F.col("count") > 1)


def repeat_parents(df: DataFrame, fk: str) -> DataFrame:
    """Parents referenced by more than one child row (a profile, not a defect)."""
    return duplicate_keys(df, fk)


def duplicate_composite_keys(df: DataFrame, keys: Sequence[str], drop_nulls: bool = False) -> DataFrame:
    """Key combinations held by more than one row; NULLs group together unless dropped."""
    base = df.dropna(subset=list(keys)) if drop_nulls else df
    return base.groupBy(*keys).count().where(F.col("count") > 1)


def duplicate_normalized(df: DataFrame, col: str, drop_nulls: bool = False) -> DataFrame:
    """Normal forms (trimmed, lower-cased) held by more than one row."""
    base = df.where(F.col(col).isNotNull()) if drop_nulls else df
    return base.groupBy(normal_form(col).alias("normal_form")).count().where(F.col("count") > 1)


def numeric_summary(df: DataFrame, cols: Sequence[str], table: str = "") -> DataFrame:
    """Minimum, maximum and mean per column (see ``range_summary``)."""
    return range_summary(df, table, cols)


def latest_date(df: DataFrame, col: str) -> DataFrame:
    """The latest value of a date column: column latest."""
    return df.agg(F.max(col).alias("latest"))


def missing_by_group(df: DataFrame, col: str, by: str) -> DataFrame:
    """NULL values of ``col`` counted per ``by`` value (NULL is a group)."""
    return df.where(F.col(col).isNull()).groupBy(by).count()


def sorted_extremes(df: DataFrame, col: str, id_col: str, desc: bool = False, n: int | None = None) -> DataFrame:
    """Non-NULL values sorted to show the extremes, ties by id; optionally the first ``n``."""
    order = F.col(col).desc() if desc else F.col(col).asc()
    out = df.where(F.col(col).isNotNull()).orderBy(order, F.col(id_col).asc_nulls_first())
    return out.limit(n) if n is not None else out


def sorted_domain(df: DataFrame, col: str) -> DataFrame:
    """Distinct values in code-point order, NULL last."""
    return df.select(col).distinct().orderBy(F.col(col).asc_nulls_last())


def sample_violations(df: DataFrame, predicate: Column, order: Sequence[Column], n: int = 20) -> DataFrame:
    """Up to ``n`` rows breaking ``predicate``, in a repeatable order."""
    return df.where(predicate).orderBy(*order).limit(n)
