"""Packing documents into as few fixed-length training sequences as possible.

Only the number of pieces of each length decides how well they can be packed,
and there are never more lengths than a sequence has places. So the plan is
made on that histogram, and pieces are put into the plan by their rank:

1. Large pieces, sorted by length, are cut into groups of equal cardinality,
   and each group counts as its longest piece (linear grouping).
2. For these few sizes, configurations that fill a sequence are chosen, each
   used as often as the groups allow.
3. Actual pieces take the places of their group. They are a little shorter
   than planned, which leaves room.
4. Small pieces go, longest first, where they fit best, and into new
   sequences when nothing is left.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrubline.llm.running import running_total
from scrubline.llm.storage import ship_code, written
from scrubline.llm.tokens import token_pieces

CAPACITY = 2048

#: Pieces up to this part of a sequence are small.
SMALL = 1 / 3

#: Sizes that large pieces are rounded to.
GROUPS = 1024


def fullest(sizes: list[int], left: list[int], room: int) -> dict[int, int]:
    """How many of each size (with ``left`` available) fill ``room`` best, larger ones first."""
    via = np.full(room + 1, -1, dtype=np.int32)
    reached = np.zeros(room + 1, dtype=bool)
    reached[0] = True
    for g, size in enumerate(sizes):
        edge = reached.copy()
        for _ in range(min(left[g], room // size)):
            step = np.zeros(room + 1, dtype=bool)
            step[size:] = edge[:-size]
            step &= ~reached
            if not step.any():
                break
            via[step] = g
            reached |= step
            edge = step
        if reached[room]:
            break
    at, chosen = int(np.flatnonzero(reached)[-1]), defaultdict(int)
    while at:
        chosen[int(via[at])] += 1
        at -= sizes[via[at]]
    return chosen


def configure(sizes: list[int], counts: list[int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Configurations (pieces per size) and how many sequences use each, until every piece has a place."""
    left, out = list(counts), []
    for g, size in enumerate(sizes):
        while left[g]:
            left[g] -= 1
            chosen = fullest(sizes[g:], left[g:], capacity - size)
            left[g] += 1
            use = {g + k: n for k, n in chosen.items()}
            use[g] = use.get(g, 0) + 1
            times = min(left[k] // n for k, n in use.items())
            for k, n in use.items():
                left[k] -= n * times
            out.append((use, times))
    return out


def plan_large(lengths: dict[int, int], capacity: int) -> tuple[np.ndarray, int]:
    """Where large pieces go: rows (first rank, first sequence, pieces per sequence), and the number of sequences.

    Ranks count the pieces from the longest on. Pieces as long as a sequence
    are a group of their own.
    """
    order = sorted(lengths, reverse=True)
    total, full = sum(lengths.values()), lengths.get(capacity, 0)
    group = max(1, -(-(total - full) // GROUPS))
    ends = np.cumsum([lengths[x] for x in order])
    firsts = [0] * (full > 0) + list(range(full, total, group))
    sizes = [order[int(np.searchsorted(ends, r, side="right"))] for r in firsts]
    counts = np.diff([*firsts, total]).tolist()
    segments, used, sequences = [], list(firsts), 0
    for use, times in configure(sizes, counts, capacity):
        for g, n in use.items():
            segments.append((used[g], sequences, n))
            used[g] += n * times
        sequences += times
    return np.array(sorted(segments), dtype=np.int64).reshape(-1, 3), sequences


def plan_small(lengths: dict[int, int], room: dict[int, int], capacity: int) -> np.ndarray:
    """Where small pieces go: rows (first rank, first bin, pieces per bin).

    Ranks count the pieces from the longest on; bins are the sequences from
    the least room on, followed by new ones. A bin that took pieces comes up
    again with what room it has left.
    """
    free: dict[int, list[tuple[int, int]]] = defaultdict(list)
    bins = 0
    for size in sorted(room):
        if size:
            free[size].append((bins, room[size]))
        bins += room[size]
    segments, rank = [], 0
    for size in sorted(lengths, reverse=True):
        left = lengths[size]
        while left:
            fit = min((f for f, spans in free.items() if f >= size and spans), default=None)
            if fit is None:
                new = -(-left // (capacity // size))
                free[capacity].append((bins, new))
                bins += new
                continue
            first, count = free[fit].pop()
            each = min(fit // size, left)
            take = min(count, left // each)
            segments.append((rank, first, each))
            if take < count:
                free[fit].append((first + take, count - take))
            if fit > each * size:
                free[fit - each * size].append((first, take))
            rank += each * take
            left -= each * take
    return np.array(segments, dtype=np.int64).reshape(-1, 3)


def _places(lengths: dict[int, int], segments: np.ndarray, descending: bool = True):
    """Column function of (length, rank within the length): the sequence or bin that a plan names."""
    base, rank = np.zeros(max(lengths, default=0) + 1, dtype=np.int64), 0
    for size in sorted(lengths, reverse=descending):
        base[size] = rank
        rank += lengths[size]

    @F.pandas_udf("long")
    def place(length: pd.Series, within: pd.Series) -> pd.Series:
        at = base[length.to_numpy()] + within.to_numpy()
        row = segments[np.searchsorted(segments[:, 0], at, side="right") - 1]
        return pd.Series(row[:, 1] + (at - row[:, 0]) // row[:, 2])

    return place


def _ranked(rows: DataFrame, size: str, key: str, count: int) -> DataFrame:
    """``rows`` with ``within``: how many rows of the same size come before, in a fixed order."""
    spread = rows.withColumn("_spread", F.xxhash64(key))
    return running_total(spread, size, "_spread", [key], F.lit(1), count, "within").drop("_spread")


def _histogram(rows: DataFrame, size: str) -> dict[int, int]:
    """Rows per size; at most one entry per place in a sequence."""
    return {r[0]: r[1] for r in rows.groupBy(size).count().collect()}


def assign(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``key``, ``sequence_id`` and ``offset`` for every row of ``pieces`` (``key``, ``length`` up to ``capacity``)."""
    small = int(capacity * SMALL)
    lengths = _histogram(pieces, "length")
    count = sum(lengths.values())
    large_lengths = {k: n for k, n in lengths.items() if k > small}
    small_lengths = {k: n for k, n in lengths.items() if k <= small}
    ranked = written(_ranked(pieces, "length", "key", count), "ranked")

    segments, sequences = plan_large(large_lengths, capacity)
    large = ranked.where(F.col("length") > small).select(
        "key", "length", _places(large_lengths, segments)("length", "within").alias("sequence_id")
    )
    large = written(large, "large")

    rooms = large.groupBy("sequence_id").agg((capacity - F.sum("length")).alias("room"))
    rooms = written(_ranked(rooms, "room", "sequence_id", sequences), "rooms")
    room = _histogram(rooms, "room")
    bins = rooms.select(
        (_places(room, np.array([[0, 0, 1]]), descending=False)("room", "within")).alias("bin"), "sequence_id"
    )
    put = ranked.where(F.col("length") <= small).select(
        "key", "length", _places(small_lengths, plan_small(small_lengths, room, capacity))("length", "within").alias("bin")
    )
    # Bins beyond the sequences of large pieces are new sequences.
    put = put.join(bins, "bin", "left").select("key", "length", F.coalesce("sequence_id", "bin").alias("sequence_id"))

    earlier = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "key").rowsBetween(Window.unboundedPreceding, -1)
    return large.unionByName(put).select(
        "key", "sequence_id", F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset")
    )


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = CAPACITY,
    end_id: int = 0,
    keep: Column | None = None,
) -> DataFrame:
    """Every document's tokens, placed into sequences of at most ``capacity`` tokens.

    ``vocabulary`` is the content of a byte-level BPE tokenizer file. Each
    text is followed by ``end_id``; only longer ones are cut, and what does
    not fill a piece comes first. Returns one row per piece: the id, ``piece``
    (from 0), ``start`` in its document, ``length``, the ids as little-endian
    32-bit numbers (or ``keep``, an expression over ``ids``), ``sequence_id``
    and ``offset`` there; a sequence has no gaps.

    A null or empty text is ``end_id`` alone. Rows without an id, or that
    repeat one, are packed like all others. Other columns are not read.
    """
    ship_code(docs.sparkSession)
    source = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    schema = "id long, piece int, start long, length long, ids binary"
    pieces = source.mapInArrow(token_pieces(vocabulary, capacity, end_id), schema)
    pieces = pieces.select("id", "piece", "start", "length", F.col("ids") if keep is None else keep)
    pieces = written(pieces.withColumn("key", F.monotonically_increasing_id()), "pieces")
    placed = pieces.join(assign(pieces.select("key", "length"), capacity), "key").drop("key")
    return placed.withColumnRenamed("id", id_col)
