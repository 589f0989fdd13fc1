"""Dense, gap-free sequence numbers without a single-partition window.

A global ``row_number()`` funnels every row through one task. Instead, rows
are range-partitioned and sorted in place, so that a row's number is its
place in its own partition plus the sizes of the partitions before it. The
sorted rows are written once: their places are then facts that a lost
executor cannot change. Only partition sizes, one number per partition, are
added up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scrubline.sources.storage import job_folder, work_copy

#: ``monotonically_increasing_id`` keeps the row's place in its lower bits and the partition above them.
PLACE_BITS = 33


def assign_sequence_ids(df: DataFrame, order_col: str, id_col: str, start: int = 1, partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` numbering rows start, start+1, ... in ascending ``order_col``.

    Ties on ``order_col`` are broken by every other column, so the numbering
    is repeatable and a value that many rows share is spread over partitions;
    NULL keys come last. ``partitions`` defaults to the session's setting.
    """
    ordering = [F.col(order_col).asc_nulls_last()] + [F.col(c).asc_nulls_first() for c in df.columns if c != order_col]
    ranged = df.repartitionByRange(partitions, *ordering) if partitions else df.repartitionByRange(*ordering)
    placed = ranged.sortWithinPartitions(*ordering).withColumn("_at", F.monotonically_increasing_id())
    placed = work_copy(placed, job_folder(df.sparkSession, "rows_in_order"))
    part = F.shiftright("_at", PLACE_BITS)
    before = F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = (
        placed.groupBy(part.alias("_part"))
        .agg(F.count(F.lit(1)).alias("_size"))
        .select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    )
    place = F.col("_at").bitwiseAND((1 << PLACE_BITS) - 1)
    numbered = placed.join(offsets, part == F.col("_part")).withColumn(id_col, F.lit(int(start)).cast("long") + F.col("_before") + place)
    return numbered.drop("_at", "_part", "_before")


def split_returns(
    items: DataFrame, as_of, id_col: str = "order_item_id", qty: str = "quantity", start: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Move rows with a negative quantity out as return records with dense ids.

    Returns (kept rows, returns with return_id, the line id, quantity_returned
    and return_date = ``as_of``). Zero and NULL quantities stay kept.
    """
    negative = F.coalesce(F.col(qty) < 0, F.lit(False))
    returns = items.where(negative).select(
        id_col, F.abs(F.col(qty)).cast("int").alias("quantity_returned"), F.lit(as_of).alias("return_date")
    )
    numbered = assign_sequence_ids(returns, id_col, "return_id", start)
    return items.where(~negative), numbered.select("return_id", id_col, "quantity_returned", "return_date")
