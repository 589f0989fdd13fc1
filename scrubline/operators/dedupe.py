"""Deduplication: keep-first per key, latest versions, survivor maps.

Keep-first is ``row_number() == 1`` over the key. Spark plans it with a
partial ``WindowGroupLimit`` before the shuffle, so each map task forwards at
most one row per key and a key holding a third of all rows costs no more
than any other. Rows that lose are found by an anti-join against the
winners, never by a window over the whole group. Every ordering ends with a
total tie-break, so results never depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrubline.operators.integrity import delete_by_keys, remap_foreign_key, splittable
from scrubline.sources.storage import work_copy


def keep_first(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """The first row of each key group under ``order``; NULL keys form one group."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def column_order(df: DataFrame, exclude: Sequence[str] = ()) -> list[Column]:
    """Ascending, NULLs-first ordering on every column in table order."""
    return [F.col(c).asc_nulls_first() for c in df.columns if c not in exclude]


def latest_versions(df: DataFrame, key: str, ts: str = "ingested_at") -> DataFrame:
    """One row per ``key``: the latest ``ts``; ties go to the row smallest in column order."""
    return keep_first(df, [key], [F.col(ts).desc_nulls_last(), *column_order(df)])


def first_arrivals(df: DataFrame, key: str, ts: str = "ingested_at") -> DataFrame:
    """One row per ``key``: the earliest ``ts``; ties go to the row smallest in column order."""
    return keep_first(df, [key], [F.col(ts).asc_nulls_last(), *column_order(df)])


def survivors(df: DataFrame, group: str, order: Sequence[Column]) -> DataFrame:
    """Rank-1 row per ``group`` value (NULL is a group), plus the group's row count.

    The row count is a separate partial aggregation and a join on the group
    key, so no task ever holds a whole group.
    """
    first = keep_first(df, [group], order)
    sizes = df.groupBy(F.col(group).alias("_g")).agg(F.count(F.lit(1)).alias("group_rows"))
    return first.join(sizes, first[group].eqNullSafe(sizes["_g"]), "inner").drop("_g")


def survivor_map(df: DataFrame, id_col: str, group: str, order: Sequence[Column], skip_null_group: bool = True) -> DataFrame:
    """Map every non-surviving id of a group to the group survivor's id.

    Columns: old_id, new_id, and the group value. Rows whose id equals the
    survivor's give no pair; an old id reaching several survivors keeps the
    smallest. With ``skip_null_group`` the NULL group gives no pairs.
    """
    base = df.where(F.col(group).isNotNull()) if skip_null_group else df
    winners = keep_first(base, [group], order).select(
        F.col(group).alias("_g"), F.col(id_col).alias("new_id")
    )
    members = base.select(F.col(id_col).alias("old_id"), F.col(group).alias("_g")).where(F.col("old_id").isNotNull())
    pairs = members.join(winners, members["_g"].eqNullSafe(winners["_g"]), "inner").where(F.col("old_id") != F.col("new_id"))
    best = F.min(F.struct("new_id", members["_g"].alias(group))).alias("_m")
    return pairs.groupBy(*splittable("old_id")).agg(best).select(
        "old_id", "_m.new_id", f"_m.{group}"
    )


def group_min_losers(df: DataFrame, id_col: str, keys: Sequence[str]) -> DataFrame:
    """Ids that are the lowest id of no key group (NULL equals NULL in keys).

    Columns: the id, kept_id (the lowest id of its group; the smallest when the
    id falls in several groups).
    """
    df = df.select(id_col, *keys).distinct()
    part = F.pmod(F.hash(*keys), F.lit(8)).alias("_part")  # see integrity.splittable
    mins = df.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], part).agg(F.min(id_col).alias("kept_id"))
    cond = None
    for i, k in enumerate(keys):
        c = F.col(k).eqNullSafe(F.col(f"_k{i}"))
        cond = c if cond is None else cond & c
    joined = df.join(mins, cond, "inner").where(F.col(id_col).isNotNull())
    lowest = F.max(F.col(id_col) == F.col("kept_id"))
    found = joined.groupBy(*splittable(id_col)).agg(F.min("kept_id").alias("kept_id"), lowest.alias("_lowest"))
    return found.where(~F.col("_lowest")).select(id_col, "kept_id")


def rank_duplicates(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column], rank_col: str = "rn") -> DataFrame:
    """Number rows within each key group under ``order`` (1 is the survivor).

    A full ranking puts each group in one task; use ``keep_first`` or
    ``survivor_map`` when only the survivor matters, which combine before the
    shuffle.
    """
    return df.withColumn(rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))


def dedupe_keep_first(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """Keep the rank-1 row of each key group; NULL keys form one group."""
    return keep_first(df, keys, order)


def merge_duplicates(
    parent: DataFrame, child: DataFrame, id_col: str, key: Column, order: Sequence[Column], fk: str | None = None, work: str | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Keep the first parent row per ``key`` and point children of the others at it.

    Returns (surviving parents with their key in ``_key``, remapped children,
    id map with old_id, new_id and the group key ``_key``). Parents with a
    NULL key also keep only their first row, but their children are not
    moved, since NULL matches no key. Groups are ranked once; an old id that
    reaches several survivors keeps the smallest. ``fk`` is the children's
    reference column (default ``id_col``). With ``work``, the survivors are
    written there once, since the id map builds on them too.
    """
    keyed = parent.withColumn("_key", key)
    kept = keep_first(keyed, ["_key"], order)
    if work is not None:
        kept = work_copy(kept, work)
    winners = kept.where(F.col("_key").isNotNull()).select(F.col("_key").alias("_g"), F.col(id_col).alias("new_id"))
    members = keyed.where(F.col("_key").isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("old_id"), F.col("_key").alias("_m")
    )
    pairs = members.join(winners, members["_m"] == winners["_g"]).where(F.col("old_id") != F.col("new_id"))
    best = F.min(F.struct("new_id", F.col("_m").alias("_key"))).alias("_b")
    id_map = pairs.groupBy(*splittable("old_id")).agg(best).select("old_id", "_b.new_id", "_b._key")
    return kept, remap_foreign_key(child, fk or id_col, id_map), id_map


def dedupe_cascade(parent: DataFrame, child: DataFrame, id_col: str, keys: Sequence[str], fk: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Keep the lowest id per ``keys`` group (NULL equals NULL) and drop the other ids with their children.

    Returns (parents without the removed ids, children without their rows).
    Children with a NULL or unknown reference are never removed.
    """
    removed = group_min_losers(parent, id_col, keys).select(id_col)
    return delete_by_keys(parent, id_col, removed), delete_by_keys(child, fk or id_col, removed, id_col)
