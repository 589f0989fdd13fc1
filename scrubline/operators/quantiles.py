"""Exact and approximate group quantiles, and interquartile fences.

Exact quantiles are computed from value counts, not from the values
themselves: one partial aggregation to (group, value, count), then a window
over the distinct values of each group gives cumulative counts, and the two
ranks around each interpolation point are found by a final aggregation. A
hot group therefore costs memory in its number of distinct values, never in
its number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_group_quantiles(
    df: DataFrame, group: str, value: str | Column, probs: Sequence[float], names: Sequence[str], kind: str = "double"
) -> DataFrame:
    """Linearly interpolated quantiles of the non-NULL values per group.

    For n sorted values the p-quantile lies at position 1 + p(n - 1), as in
    ``percentile_cont``. Columns: group, one column per name of type ``kind``
    (a decimal type gives exact quantiles), n.
    NULL is a group of its own; groups without a non-NULL value give no row.
    """
    v = (F.col(value) if isinstance(value, str) else value).cast(kind)
    share = "double" if kind == "double" else "decimal(6,4)"
    counts = df.select(F.col(group).alias("_g"), v.alias("_v")).where(F.col("_v").isNotNull())
    counts = counts.groupBy("_g", "_v").agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy("_g").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("_g")
    counts = counts.withColumn("_cum", F.sum("_c").over(running)).withColumn("_n", F.sum("_c").over(whole))
    aggs = [F.first("_n").alias("n")]
    for i, p in enumerate(probs):
        pos = F.lit(str(p)).cast(share) * (F.col("_n") - F.lit(1)) + F.lit(1)
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs += [
            F.min(F.when(F.col("_cum") >= lo, F.col("_v"))).alias(f"_lo{i}"),
            F.min(F.when(F.col("_cum") >= hi, F.col("_v"))).alias(f"_hi{i}"),
            F.first(pos - lo).alias(f"_f{i}"),
        ]
    per_group = counts.groupBy("_g").agg(*aggs)
    outs = [
        (F.col(f"_lo{i}") + F.col(f"_f{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).cast(kind).alias(name)
        for i, name in enumerate(names)
    ]
    return per_group.select(F.col("_g").alias(group), *outs, F.col("n").cast("bigint"))


def approx_group_quantiles(
    df: DataFrame, group: str, value: str | Column, probs: Sequence[float], names: Sequence[str], accuracy: int = 10_000
) -> DataFrame:
    """Greenwald-Khanna quantiles per group (rank error about n / accuracy), plus exact n."""
    v = (F.col(value) if isinstance(value, str) else value).cast("double")
    base = df.select(F.col(group).alias(group), v.alias("_v")).where(F.col("_v").isNotNull())
    agg = base.groupBy(group).agg(
        F.percentile_approx("_v", list(probs), accuracy).alias("_q"), F.count(F.lit(1)).alias("n")
    )
    return agg.select(group, *[F.col("_q")[i].alias(name) for i, name in enumerate(names)], "n")


def iqr_outliers(
    df: DataFrame, group: str, value: str, quartiles: DataFrame, k: float = 1.5, q1: str = "q1", q3: str = "q3"
) -> DataFrame:
    """Rows whose value lies strictly outside [q1 - k*iqr, q3 + k*iqr] of their group.

    The join on the group is an equi-join that is not NULL-safe, so rows of a
    NULL group, like rows with a NULL value, are never reported. Decimal
    quartiles make the comparison exact, so a value on a fence stays inside.
    """
    kind = dict(quartiles.dtypes)[q1]
    reach = F.lit(str(k)).cast("double" if kind == "double" else "decimal(6,4)") * (F.col(q3) - F.col(q1))
    fences = quartiles.select(F.col(group).alias("_g"), (F.col(q1) - reach).alias("_low"), (F.col(q3) + reach).alias("_high"))
    v = F.col(value).cast(kind)
    joined = df.join(fences, df[group] == fences["_g"], "inner")
    return joined.where((v < F.col("_low")) | (v > F.col("_high"))).select(*[df[c] for c in df.columns])


def group_quartiles(df: DataFrame, col: str, by: str) -> DataFrame:
    """Exact interpolated first and third quartiles of ``col`` per ``by``: columns by, q1, q3, n."""
    return exact_group_quantiles(df, by, col, [0.25, 0.75], ["q1", "q3"])
