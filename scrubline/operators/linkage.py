"""Record linkage without labelled examples.

Candidate pairs are neighbours in several sorted orders, so their number grows
with the records and not with the size of any group. Each fact of a pair is
compared on a few levels. What a level says about a pair is learnt from the
pairs themselves: expectation maximisation tells how often records of one
person agree on a fact, and how often those of strangers do (the model of
Fellegi and Sunter).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrubline.operators.sequence import assign_sequence_ids

#: Levels of agreement; missing facts say nothing.
MISSING, DIFFERENT, CLOSE, EQUAL = range(4)


def agreement(a: Column, b: Column, typos: int = 0) -> Column:
    """How far two values agree; up to ``typos`` edits count as close."""
    level = F.when(a.isNull() | b.isNull(), MISSING).when(a == b, EQUAL)
    if typos:
        level = level.when(F.levenshtein(a, b, typos) >= 0, CLOSE)
    return level.otherwise(DIFFERENT)


def neighbours(
    records: DataFrame, order: Sequence[Column], reach: int, typos: Mapping[str, int] | None = None, key: str = "record", block: int = 1000
) -> DataFrame:
    """Pairs ``a`` and ``b`` of keys that stand at most ``reach`` places apart when sorted by ``order``.

    With ``typos``, ``levels`` is their agreement on each column named there,
    in that order. Records for which all of ``order`` is NULL are left out. Records
    are shuffled in blocks of the sorted order and compared there, so that no
    pair carries their facts.
    """
    typos, block = typos or {}, max(block, reach)
    parts = [F.coalesce(c.cast("string"), F.lit("")) for c in order]
    known = F.coalesce(*order).isNotNull() if len(order) > 1 else order[0].isNotNull()
    some = records.select(F.concat_ws("\x01", *parts).alias("_order"), key).where(known)
    placed = assign_sequence_ids(some, "_order", "_place").select(F.col(key).alias("_key"), "_place")
    facts = placed.join(records.select(key, *typos), F.col("_key") == F.col(key)).select("_place", F.struct(key, *typos).alias("b"))
    # The first records of a block are also neighbours of the last ones in the block before.
    own = F.floor(F.col("_place") / block)
    blocks = F.array_distinct(F.array(own, F.floor((F.col("_place") - reach) / block)))
    rows = facts.select("*", own.alias("_own"), F.explode(blocks).alias("_block"))
    near = Window.partitionBy("_block").orderBy("_place")
    after = F.array(*[F.lead("b", i).over(near) for i in range(1, reach + 1)])
    pairs = rows.select(F.col("b").alias("a"), "_own", "_block", after.alias("_after")).where("_own = _block")
    pairs = pairs.select("a", F.explode("_after").alias("b")).where("b is not null")
    levels = [agreement(F.col(f"a.{name}"), F.col(f"b.{name}"), edits) for name, edits in typos.items()]
    a, b = F.col(f"a.{key}"), F.col(f"b.{key}")
    return pairs.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"), *([F.array(*levels).alias("levels")] if levels else []))


def _patterns(pairs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Distinct agreement patterns and their counts: at most four to the power of the number of facts."""
    rows = pairs.groupBy("levels").count().collect()
    return np.array([r["levels"] for r in rows], dtype=int), np.array([r["count"] for r in rows], dtype=float)


def _shares(patterns: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Share of each level among the known values of each fact, smoothed by half a pair."""
    shares = np.ones((patterns.shape[1], 4))
    for i, column in enumerate(patterns.T):
        counts = np.bincount(column, weights, minlength=4)[DIFFERENT:] + 0.5
        shares[i, DIFFERENT:] = counts / counts.sum()
    return shares


def match_weights(candidates: DataFrame, rounds: int = 500) -> tuple[np.ndarray, float]:
    """Weight of each fact's levels and the weight that all candidates start with, in natural logarithms.

    A pair whose weights and the start add up to more than 0 is more likely
    one person than not. ``candidates`` has ``levels`` from :func:`neighbours`.
    """
    patterns, counts = _patterns(candidates)
    facts = np.arange(patterns.shape[1])
    # To begin with, records of one person agree on nine facts in ten, and those of strangers on one.
    together, apart = (np.tile([1.0, *shares], (len(facts), 1)) for shares in ((0.05, 0.05, 0.9), (0.85, 0.05, 0.1)))
    share = 0.05
    for _ in range(rounds):
        odds = np.log(share / (1 - share)) + (np.log(together) - np.log(apart))[facts, patterns].sum(axis=1)
        match = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        together, apart = _shares(patterns, counts * match), _shares(patterns, counts * (1 - match))
        new = float(np.clip((counts * match).sum() / counts.sum(), 1e-6, 1 - 1e-6))
        if abs(new - share) < 1e-9:
            break
        share = new
    return np.log(together) - np.log(apart), float(np.log(share / (1 - share)))


def evidence(levels: Column, weights: np.ndarray, start: float) -> Column:
    """Logarithm of the odds that a pair with these levels is one person."""
    table = F.array(*(F.array(*map(F.lit, row)) for row in weights.tolist()))
    return F.aggregate(F.zip_with(levels, table, lambda level, row: F.get(row, level)), F.lit(start), lambda total, w: total + w)
