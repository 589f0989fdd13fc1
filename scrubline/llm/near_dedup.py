"""Near-duplicate documents by one-permutation hashing, confirmed on whole shingle sets.

Every document becomes the set of its distinct five-word shingles. Documents
with equal sets are one class. One hash per shingle fills a fixed number of
bins with their smallest value; an empty bin borrows from another bin by a
fixed random probe order (optimal densification). Groups of bins (bands) are
bucket keys, and each bucket links all its classes to one centre only, the
class that shares the most buckets, so pairs grow with the bucket's size and
not its square.

Two members of a bucket can be similar to each other although neither is
similar to the centre. Those links are found exactly as well: both members
were compared with the same centre, so their shingles can be put in one order,
those foreign to the centre first. Similar sets must share a shingle among
the first few in any common order, and heavily edited copies of one text have
only their own edits there, so the search stays small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scrubline.llm.components import connected
from scrubline.llm.shingles import mix64, shingle_sets
from scrubline.llm.storage import free_name, ship_code, written

BANDS = 20
ROWS = 5
BINS = BANDS * ROWS

_EDGES = (np.arange(BINS, dtype=object) * (1 << 64) // BINS).astype(np.uint64)
#: Where an empty bin looks for a value: fixed random bins, then the next filled one.
_PROBES = (mix64(np.arange(BINS * 128, dtype=np.uint64)) % np.uint64(BINS)).astype(np.int64).reshape(BINS, 128)
_BAND_SALT = mix64(np.arange(BANDS, dtype=np.uint64) + np.uint64(1 << 32))


def bin_minima(shingles: np.ndarray) -> np.ndarray:
    """One smallest hash per bin of a sorted, non-empty shingle set, without empty bins."""
    at = np.searchsorted(shingles, _EDGES)
    filled = np.diff(np.append(at, len(shingles))) > 0
    source = np.arange(BINS)
    empty = np.flatnonzero(~filled)
    if len(empty):
        hit = filled[_PROBES[empty]]
        first = hit.argmax(axis=1)
        source[empty] = _PROBES[empty, first]
        lost = empty[~hit[np.arange(len(empty)), first]]
        if len(lost):
            bins = np.flatnonzero(filled)
            source[lost] = bins[np.searchsorted(bins, lost) % len(bins)]
    return shingles[at[source]]


def band_keys(minima: np.ndarray) -> np.ndarray:
    """One bucket key per band for a row of bin minima (or a matrix of such rows)."""
    rows = minima.reshape(*minima.shape[:-1], BANDS, ROWS)
    key = np.broadcast_to(_BAND_SALT, rows.shape[:-1]).copy()
    for i in range(ROWS):
        key = mix64(key + rows[..., i])
    return key


def smallest_linkable(percent: int) -> int:
    """Sets with fewer shingles are similar enough only to equal sets."""
    return -(-percent // (100 - percent))


def _signatures(width: int, percent: int):
    """Arrow function: id and text to id, set size, set fingerprint and band keys."""
    least = smallest_linkable(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, marks, keys = [], [], []
            for s in shingle_sets(batch.column(1), width):
                sizes.append(len(s))
                if not len(s):
                    marks.append(None)
                    keys.append(None)
                    continue
                spread = mix64(s)
                marks.append(np.array([s.sum(), spread.sum()], dtype=np.uint64).tobytes())
                keys.append(band_keys(bin_minima(s)).view(np.int64) if len(s) >= least else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(marks, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                names=["id", "n", "mark", "bands"],
            )

    return run


def _compare(width: int, percent: int, keep_order: bool):
    """Arrow function: pairs with both texts to the pair, whether it is linked, and the head of b's order.

    The head holds b's shingles that any sufficiently similar set in the same
    order must meet: those that a lacks come first, each part by hash.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked, sizes, extra, heads = [], [], [], []
            for a, b in zip(shingle_sets(batch.column(2), width), shingle_sets(batch.column(3), width), strict=True):
                shared = np.isin(b, a, assume_unique=True)
                both = int(shared.sum())
                linked.append(100 * both >= percent * (len(a) + len(b) - both))
                sizes.append(len(b))
                extra.append(len(b) - both)
                if keep_order:
                    length = len(b) - -(-percent * len(b) // 100) + 1
                    heads.append(np.concatenate([b[~shared], b[shared]])[:length].view(np.int64))
                else:
                    heads.append(None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array(linked, pa.bool_()),
                    pa.array(sizes, pa.int64()),
                    pa.array(extra, pa.int64()),
                    pa.array(heads, pa.list_(pa.int64())),
                ],
                names=["a", "b", "linked", "n", "extra", "head"],
            )

    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 85) -> DataFrame:
    """Duplicate class of every document.

    Documents are linked when their sets of ``width``-word shingles share at
    least ``percent`` of their union. Returns one row per row of ``docs``:
    the id, ``n_shingles`` (size of the set), ``component_id`` (smallest id
    reachable over links) and ``kept`` (the id is its component's smallest).

    A null, empty or wordless text has an empty set and is linked with
    nothing. A row without an id is linked with nothing, has no component and
    is kept. Rows that repeat an id stay separate rows of one component.
    Other columns of ``docs`` are not read.
    """
    ship_code(docs.sparkSession)
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = written(
        source.mapInArrow(_signatures(width, percent), "id long, n long, mark binary, bands array<long>"), "signatures"
    )
    # One class per distinct set, named by its smallest id.
    classes = written(
        signed.where("mark is not null and id is not null")
        .groupBy("mark", "n")
        .agg(F.min("id").alias("rep"), F.min_by("bands", "id").alias("bands")),
        "classes",
    )
    buckets = classes.where("bands is not null").select("rep", F.explode("bands").alias("key"))
    shared = buckets.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    crowded = written(buckets.join(shared, "key"), "buckets")
    weight = crowded.groupBy("rep").agg(F.sum("size").alias("weight"))
    centre = (
        crowded.join(weight, "rep")
        .groupBy("key")
        .agg(F.max(F.struct("weight", (-F.col("rep")).alias("minus"))).alias("top"))
        .select("key", (-F.col("top.minus")).alias("a"))
    )
    stars = written(
        crowded.join(centre, "key").where("a <> rep").select("a", F.col("rep").alias("b")).distinct(), "stars"
    )
    involved = stars.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = written(source.join(involved, "id"), "texts")
    texts = texts.select("id", "text")

    schema = "a long, b long, linked boolean, n long, extra long, head array<long>"

    def compared(pairs: DataFrame, keep_order: bool) -> DataFrame:
        left = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
        right = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
        both = pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
        return both.mapInArrow(_compare(width, percent, keep_order), schema)

    first = written(compared(stars, True), "compared")
    # Members of one star that may still be similar to each other: one of them is not linked to the centre.
    heads = first.select("a", "b", "linked", "n", "extra", F.posexplode("head").alias("place", "shingle"))
    loose = heads.where(~F.col("linked")).select(
        "a", "shingle", *(F.col(c).alias(f"{c}_x") for c in ("b", "n", "extra", "place"))
    )
    # What both sets can share at most, given where their first common shingle stands.
    room = F.least(F.col("n_x") - F.col("place_x"), F.col("n") - F.col("place"))
    rest = (
        loose.join(heads, ["a", "shingle"])
        .where((F.col("b_x") < F.col("b")) | (F.col("linked") & (F.col("b_x") != F.col("b"))))
        .where((100 + percent) * room >= percent * (F.col("n_x") + F.col("n")))
        .where((100 + percent) * F.abs(F.col("extra_x") - F.col("extra")) <= (100 - percent) * (F.col("n_x") + F.col("n")))
        .select(F.least("b_x", "b").alias("a"), F.greatest("b_x", "b").alias("b"))
        .distinct()
    )
    second = compared(rest, False)
    links = first.where("linked").select("a", "b").unionByName(second.where("linked").select("a", "b"))
    labels = connected(links)

    named = (
        classes.select("mark", "n", "rep")
        .join(labels, classes["rep"] == labels["id"], "left")
        .select("mark", "n", F.coalesce("label", "rep").alias("found"))
    )
    component = F.when(F.col("mark").isNull() | F.col("id").isNull(), F.col("id")).otherwise(F.col("found"))
    return (
        signed.select("id", "n", "mark")
        .join(named, ["mark", "n"], "left")
        .select(
            F.col("id").alias(id_col),
            F.col("n").alias("n_shingles"),
            component.alias("component_id"),
            (component.isNull() | (component == F.col("id"))).alias("kept"),
        )
    )


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that :func:`near_duplicates` keeps, with all their columns.

    Rows that share an id are one document, of which one row stays. Rows
    without an id all stay.
    """
    found = written(near_duplicates(docs, id_col, text_col, **options), "components")
    own_id, gone, place = F.col(id_col).cast("long"), free_name(docs, "_id"), free_name(docs, "_place")
    dropped = found.where(~F.col("kept")).select(F.col(id_col).alias(gone)).distinct()
    kept = docs.join(dropped, own_id == F.col(gone), "left_anti")
    repeated = found.where("kept").groupBy(F.col(id_col).alias(gone)).count().where("count > 1").select(gone)
    one = Window.partitionBy(id_col).orderBy(F.xxhash64(text_col), text_col)
    first = kept.join(repeated, own_id == F.col(gone), "left_semi").withColumn(place, F.row_number().over(one))
    return kept.join(repeated, own_id == F.col(gone), "left_anti").unionByName(first.where(F.col(place) == 1).drop(place))
