"""Runs of events that follow each other closely.

A window over all events of a key would put a key that holds a third of the
rows into one task. Events are therefore compared inside time slices; the last
event of each slice stands for it when the next slice is compared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Seconds per slice.
SLICE = 3600


def number_bursts(events: DataFrame, keys: Sequence[str], time: str, ties: Sequence[str], gap: int, name: str = "burst") -> DataFrame:
    """Add ``name``, the number of each event's burst within its key, from 1.

    A burst goes on while each event comes at most ``gap`` seconds after the
    one before. NULL keys are keys like any other; ``time`` must not be NULL,
    and ``ties`` order events of the same time.
    """
    micros = F.unix_micros(time)
    cut = events.withColumn("_t", micros).withColumn("_slice", F.floor(F.col("_t") / (SLICE * 1_000_000)))
    sliced = [*keys, "_slice"]

    def summed_before(value: str, of_slices: DataFrame) -> DataFrame:
        before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
        return of_slices.withColumn(value, F.max(value).over(before) if value == "_last" else F.coalesce(F.sum(value).over(before), F.lit(0)))

    def joined(rows: DataFrame, slices: DataFrame) -> DataFrame:
        """Each row with its slice's values; NULL equals NULL."""
        named = slices.select(*[F.col(c).alias(f"_of_{i}") for i, c in enumerate(sliced)], *[c for c in slices.columns if c not in sliced])
        same = [F.col(c).eqNullSafe(F.col(f"_of_{i}")) for i, c in enumerate(sliced)]
        condition = same[0]
        for s in same[1:]:
            condition = condition & s
        return rows.join(named, condition).drop(*[f"_of_{i}" for i in range(len(sliced))])

    in_slice = Window.partitionBy(*sliced).orderBy("_t", *ties)
    earlier = summed_before("_last", cut.groupBy(*sliced).agg(F.max("_t").alias("_last")))
    rows = joined(cut, earlier).withColumn("_before", F.coalesce(F.lag("_t").over(in_slice), F.col("_last")))
    starts = F.coalesce(F.col("_t") - F.col("_before") > gap * 1_000_000, F.lit(True)).cast("long")
    rows = rows.withColumn("_starts", starts).drop("_last")
    so_far = summed_before("_bursts", rows.groupBy(*sliced).agg(F.sum("_starts").alias("_bursts")))
    numbered = joined(rows, so_far).withColumn(name, F.col("_bursts") + F.sum("_starts").over(in_slice.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.drop("_t", "_slice", "_before", "_starts", "_bursts")
