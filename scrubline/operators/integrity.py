"""Referential integrity: orphans, childless parents, key remaps, placeholders.

Reference checks are ``left_anti`` joins, which keep a row whose key is NULL
(a NULL key matches nothing). Remaps are left joins against a map that is
unique on its old key, so a row is changed at most once and the row count
never grows. Join strategy is left to Catalyst and adaptive execution, which
broadcast a side only when its measured size is under the threshold, and
split the rows of a hot key when both sides are shuffled for the join (see
:func:`splittable`).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def splittable(*keys: str) -> list[Column]:
    """Grouping columns for a side that is joined on ``keys`` afterwards.

    Adaptive execution splits a hot key only if both sides are shuffled for
    the join itself. A side grouped by the join key alone is already in
    place and prevents that; grouped by the key and a part of it (``_part``,
    which the key determines, so groups are the same) it is shuffled again,
    one row per key.
    """
    return [*map(F.col, keys), F.pmod(F.hash(*keys), F.lit(8)).alias("_part")]


def orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose ``fk`` is NULL or equals no parent ``pk``."""
    keys = parent.select(F.col(pk).alias("_pk")).where(F.col("_pk").isNotNull())
    return child.join(keys, child[fk] == keys["_pk"], "left_anti")


def childless(parent: DataFrame, pk: str, child: DataFrame, fk: str) -> DataFrame:
    """Parent rows with a non-NULL ``pk`` that no child row references."""
    refs = child.select(F.col(fk).alias("_fk")).where(F.col("_fk").isNotNull())
    return parent.where(F.col(pk).isNotNull()).join(refs, F.col(pk) == refs["_fk"], "left_anti")


def has_parent(child: DataFrame, fk: str, parent: DataFrame, pk: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``fk`` equals some parent ``pk`` (False for NULL)."""
    keys = parent.select(F.col(pk).alias("_pk")).where(F.col("_pk").isNotNull())
    keys = keys.groupBy(*splittable("_pk")).agg(F.lit(True).alias("_hit")).drop("_part")
    joined = child.join(keys, child[fk] == keys["_pk"], "left")
    return joined.withColumn(flag, F.coalesce(F.col("_hit"), F.lit(False))).drop("_pk", "_hit")


def remap_foreign_key(child: DataFrame, fk: str, id_map: DataFrame, old: str = "old_id", new: str = "new_id") -> DataFrame:
    """Replace ``fk`` by the mapped id where the map has one; other rows are unchanged.

    ``id_map`` must be unique on ``old``.
    """
    m = id_map.select(F.col(old).alias("_old"), F.col(new).alias("_new"))
    cols = [F.coalesce(F.col("_new"), child[fk]).alias(fk) if c == fk else child[c] for c in child.columns]
    return child.join(m, child[fk] == m["_old"], "left").select(*cols)


def chained_map(first: DataFrame, second: DataFrame) -> DataFrame:
    """One id map (old_id, new_id) that does what ``first`` and then ``second`` do.

    Of both, the first column holds the old id, unique, and the second the new
    one. The children are then shuffled for one remap and not for two.
    """
    first = first.select(*first.columns[:2]).toDF("old_id", "_via")
    second = second.select(*second.columns[:2]).toDF("_old", "_new")
    both = first.join(second, F.col("_via") == F.col("_old"), "left").select("old_id", F.coalesce("_new", "_via").alias("new_id"))
    return both.unionByName(delete_by_keys(second, "_old", first, "old_id").toDF("old_id", "new_id"))


def delete_by_keys(df: DataFrame, key: str, doomed: DataFrame, doomed_key: str | None = None) -> DataFrame:
    """Rows whose ``key`` is not among ``doomed`` keys; NULL keys always stay."""
    dk = doomed.select(F.col(doomed_key or key).alias("_dk"))
    return df.join(dk, df[key] == dk["_dk"], "left_anti")


#: Words of 64 bits that mark wanted keys in :func:`rows_of_keys`, at most; every task gets them all.
MARK_WORDS = 1 << 20


def rows_of_keys(df: DataFrame, key: str, wanted: DataFrame, others: bool = False) -> DataFrame:
    """Rows whose ``key`` is among those of ``wanted``, or with ``others`` all other rows.

    For a large ``df`` of which few rows are wanted: hashes of the wanted keys,
    marked in a table of bounded size, tell most other rows apart where they
    are, so that only the rest is shuffled for the exact join.
    """
    keys = wanted.select(F.col(key).alias("_wanted")).where("_wanted is not null").groupBy(*splittable("_wanted")).agg(F.lit(True).alias("_hit"))

    def spot(c: str) -> Column:
        return F.pmod(F.xxhash64(c), F.lit(64 * MARK_WORDS))

    bit = F.expr("shiftleft(1L, cast(_spot % 64 as int))")
    marks = keys.select(spot("_wanted").alias("_spot")).groupBy(F.shiftright("_spot", 6).alias("_word")).agg(F.bit_or(bit).alias("_marks"))
    marked = df.join(F.broadcast(marks), F.shiftright(spot(key), 6) == F.col("_word"), "left" if others else "inner")
    likely = F.coalesce(F.getbit("_marks", (spot(key) % 64).cast("int")) == 1, F.lit(False))
    # Semi and anti joins would move below the join with the marks and shuffle every row.
    exact = marked.where(likely).join(keys, F.col(key) == F.col("_wanted"), "left" if others else "inner")
    if not others:
        return exact.select(*df.columns)
    return marked.where(~likely).select(*df.columns).unionByName(exact.where("_hit is null").select(*df.columns))


def remap_few(child: DataFrame, fk: str, id_map: DataFrame) -> DataFrame:
    """:func:`remap_foreign_key` for a map (old_id, new_id) that names few of the children: only those are shuffled.

    Reads ``child`` twice, so it should be a stored table.
    """
    ids = id_map.select(F.col("old_id").alias(fk))
    moved = remap_foreign_key(rows_of_keys(child, fk, ids), fk, id_map)
    return rows_of_keys(child, fk, ids, others=True).unionByName(moved)


def insert_if_absent(df: DataFrame, rows: DataFrame, key: str, defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Append ``rows`` whose ``key`` is not yet present; columns they lack take ``defaults``, else NULL."""
    types = dict(df.dtypes)
    for name, value in (defaults or {}).items():
        if name not in rows.columns:
            rows = rows.withColumn(name, F.lit(value).cast(types[name]))
    present = df.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull())
    new = rows.join(present, rows[key] == present["_k"], "left_anti")
    return df.unionByName(new, allowMissingColumns=True)


def reassign_orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str, placeholder: Column | int) -> DataFrame:
    """Point every child whose ``fk`` is NULL or unknown at ``placeholder``."""
    flagged = has_parent(child, fk, parent, pk, "_known")
    target = placeholder if isinstance(placeholder, Column) else F.lit(placeholder).cast(child.schema[fk].dataType)
    cols = [F.when(F.col("_known"), F.col(fk)).otherwise(target).alias(fk) if c == fk else F.col(c) for c in child.columns]
    return flagged.select(*cols)


def alias_map(df: DataFrame, id_col: str, col: str, marker: str = "_dup@", replacement: str = "@") -> DataFrame:
    """Map each row whose ``col`` holds ``marker`` to the smallest other id holding the unmarked value.

    Columns: alias_id, original_id. One hop: only one replacement pass.
    """
    keyed = df.select(F.col(id_col).alias("_id"), F.col(col).alias("_v")).where(F.col("_v").isNotNull())
    aliases = keyed.where(F.col("_v").contains(marker)).select(
        F.col("_id").alias("alias_id"), F.replace(F.col("_v"), F.lit(marker), F.lit(replacement)).alias("_t")
    )
    # The two smallest holders of an address are enough: one of them is not the alias itself.
    lowest = F.min("_id").alias("_low")
    first = keyed.groupBy(F.col("_v").alias("_h")).agg(lowest, F.max("_id").alias("_high"))
    second = (
        keyed.join(first.where("_low < _high"), F.col("_v") == F.col("_h"))
        .where(F.col("_id") > F.col("_low"))
        .groupBy(F.col("_h").alias("_h2"))
        .agg(F.min("_id").alias("_next"))
    )
    holders = first.join(second, F.col("_h") == F.col("_h2"), "left")
    original = F.when(F.col("_low") != F.col("alias_id"), F.col("_low")).otherwise(F.col("_next"))
    pairs = aliases.join(holders, aliases["_t"] == holders["_h"]).select("alias_id", original.alias("original_id"))
    return pairs.where(F.col("original_id").isNotNull()).groupBy(*splittable("alias_id")).agg(F.min("original_id").alias("original_id")).drop("_part")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` under ``name`` for SQL queries in this session."""
    df.createOrReplaceTempView(name)
    return df


def childless_parents(parent: DataFrame, child: DataFrame, key: str) -> DataFrame:
    """Parent rows whose ``key`` no child row references (same key name on both sides)."""
    return childless(parent, key, child, key)


def orphan_rows(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose ``key`` is NULL or matches no parent (same key name on both sides)."""
    return orphans(child, key, parent, key)
