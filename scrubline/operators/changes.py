"""What changed between two states of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.operators.integrity import delete_by_keys


def row_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Rows that were added, removed or changed, one per ``key``, which must be unique and not NULL on both sides.

    Columns: the key, ``change``, and the other columns of the later row, or
    of the earlier one where it was removed. NULL equals NULL.
    """
    columns = before.columns
    old = before.select(F.col(key).alias("_id"), F.struct(*columns).alias("old"))
    new = after.select(key, F.struct(*columns).alias("new"))
    both = new.join(old, F.col(key) == F.col("_id"), "full").where(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    rows = both.select(change.alias("change"), F.coalesce("new", "old").alias("row"))
    return rows.select(f"row.{key}", "change", *[f"row.{c}" for c in columns if c != key])


def with_changes(before: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """``before`` after the changes that :func:`row_changes` found."""
    return delete_by_keys(before, key, changes).unionByName(changes.where("change <> 'removed'").drop("change"))
