"""Running totals over groups of any size, in a hashed order.

A plain window would put a whole group into one task. Here each group is cut
into slices by the leading bits of the order hash: slice totals give every
slice its start, and a window adds up inside the slice only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that a slice holds on average when one group has all rows.
SLICE_ROWS = 20_000


def running_total(rows: DataFrame, group: str, order: str, ties: list[str], value: Column, count: int, name: str) -> DataFrame:
    """``rows`` with column ``name``: the total of ``value`` over the group's rows before this one.

    ``group`` must not be null; ``order`` is a 64-bit hash; ``ties`` order rows
    of equal hash. ``count`` is about the number of rows and sets how finely
    groups are cut; results do not depend on it.
    """
    bits = max(1, (max(count, 1) // SLICE_ROWS).bit_length())
    cut = rows.withColumn("_slice", F.shiftright(order, 64 - bits)).withColumn("_value", value)
    starts = (
        cut.groupBy(group, "_slice")
        .agg(F.sum("_value").alias("_slice_total"))
        .withColumn(
            "_start",
            F.coalesce(
                F.sum("_slice_total").over(
                    Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .drop("_slice_total")
    )
    inside = Window.partitionBy(group, "_slice").orderBy(order, *ties).rowsBetween(Window.unboundedPreceding, -1)
    return (
        cut.join(starts, [group, "_slice"])
        .withColumn(name, F.col("_start") + F.coalesce(F.sum("_value").over(inside), F.lit(0)))
        .drop("_slice", "_value", "_start")
    )
