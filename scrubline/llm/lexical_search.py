"""Ranked lexical search: the documents whose terms say most about each item of a query set.

A document scores for each of an item's terms that it holds: rare terms count
more, repeats count less and less, and long documents are held to more.

Items are searched in blocks of bounded size. One pass keeps what the
documents hold of a block's terms, which also yields the term statistics.
Each task then ranks its own documents in chunks. Bitmaps of the terms group a
chunk's documents by which of an item's terms they hold; the groups are scored
from the highest possible score down, until no group left can reach the
item's list. The tasks' lists, of fixed length, are merged at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scrubline.llm.storage import ship_code, written
from scrubline.llm.terms import terms_of

#: Item text that is searched for in one pass over the documents, in bytes.
BLOCK_BYTES = 256 << 10

#: Numbers of a chunk: terms in the block times documents.
CHUNK_CELLS = 1 << 23


def _matched(vocabulary: np.ndarray):
    """Arrow function: id and text to the number of terms and those of the vocabulary, by place, with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for terms in terms_of(batch.column(1)):
                found = terms.hashes()
                place = np.minimum(np.searchsorted(vocabulary, found), len(vocabulary) - 1)
                known = vocabulary[place] == found
                cells, counts = np.unique(terms.owner[known] * len(vocabulary) + place[known], return_counts=True)
                owner, place = np.divmod(cells, len(vocabulary))
                offsets = pa.array(np.searchsorted(owner, np.arange(terms.texts + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[terms.first : terms.first + terms.texts],
                        pa.array(np.bincount(terms.owner, minlength=terms.texts)),
                        pa.ListArray.from_arrays(offsets, pa.array(place, pa.int32())),
                        pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int32())),
                    ],
                    names=["id", "n", "terms", "counts"],
                )

    return run


def _by_mask(present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group the columns of a boolean matrix that are alike: one column of each group, and every column's group."""
    bits = np.packbits(present, axis=0)
    bits = np.concatenate((bits, np.zeros((-len(bits) % 8, bits.shape[1]), dtype=np.uint8)))
    words = np.ascontiguousarray(bits.T).view(np.uint64).T
    _, first, group = np.unique(words[0], return_index=True, return_inverse=True)
    for word in words[1:]:
        kinds, kind = np.unique(word, return_inverse=True)
        _, first, group = np.unique(group * len(kinds) + kind, return_index=True, return_inverse=True)
    return first, group


class _List:
    """The ``k`` highest scores of one item so far; equal scores by ascending id."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

    def reached(self, score: int) -> bool:
        """Whether a document with this score could enter the list."""
        return score > 0 and (len(self.scores) < self.k or score >= self.scores[-1])

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        some = scores > 0
        scores, ids = np.append(self.scores, scores[some]), np.append(self.ids, ids[some])
        order = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[order], ids[order]


def _search(terms: np.ndarray, weights: np.ndarray, parts: np.ndarray, most: np.ndarray, ids: np.ndarray, best: _List) -> None:
    """Add a chunk's best documents for one item to its list.

    ``parts`` holds what each document makes of each term, ``most`` the
    highest such number of each term.
    """
    own, weight = parts[terms], weights[terms]
    first, group = _by_mask(own > 0)
    limit = (weight * most[terms]) @ (own[:, first] > 0)
    falling = np.argsort(-limit, kind="stable")
    place = np.empty_like(falling)
    place[falling] = np.arange(len(falling))
    place = place[group]
    order = np.argsort(place, kind="stable")
    ends = np.cumsum(np.bincount(place, minlength=len(first)))
    at = done = 0
    while at < len(falling) and best.reached(limit[falling[at]]):
        # Enough groups at a time to fill the list.
        at = max(at + 1, int(np.searchsorted(ends, done + best.k)) + 1)
        docs = order[done : ends[min(at, len(ends)) - 1]]
        done += len(docs)
        best.add(weight @ own[:, docs], ids[docs])


def _ranked(items: list[np.ndarray], weights: np.ndarray, texts: int, total: int, k: int):
    """Arrow function: matched documents to the ``k`` best of the task for each item."""
    rows = max(1, min(4096, CHUNK_CELLS // max(len(weights), 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_List(k) for _ in items]
        for batch in batches:
            for start in range(0, len(batch), rows):
                chunk = batch.slice(start, rows)
                ids, n = (chunk.column(i).to_numpy() for i in (0, 1))
                terms, counts = (chunk.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
                owner = np.repeat(np.arange(len(chunk)), chunk.column(2).value_lengths().to_numpy())
                length = 50 + 50 * n * texts // total
                parts = np.zeros((len(weights), len(chunk)), dtype=np.int64)
                parts[terms, owner] = 1_000_000_000 * counts // (1000 * counts + 20 * length[owner])
                most = parts.max(axis=1)
                for item, found in zip(items, best, strict=True):
                    if len(item):
                        _search(item, weights, parts, most, ids, found)
        for i, found in enumerate(best):
            if len(found.ids):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found.ids), i, dtype=np.int32)), pa.array(found.ids), pa.array(found.scores)], names=["item", "doc", "score"]
                )

    return run


def _search_block(source: DataFrame, items: list[tuple], k: int) -> DataFrame:
    """``item`` (a place in ``items``), ``doc`` and ``score`` of each task's best documents."""
    named = [np.zeros(0, dtype=np.uint64) for _ in items]
    for terms in terms_of(pa.array([text for _, text in items], pa.string())):
        found = terms.hashes()
        for i in range(terms.texts):
            named[terms.first + i] = np.unique(found[terms.owner == i])
    vocabulary = np.unique(np.concatenate([*named, np.zeros(1, dtype=np.uint64)]))
    matched = written(source.mapInArrow(_matched(vocabulary), "id long, n long, terms array<int>, counts array<int>"), "matched")
    texts, total = matched.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(len(vocabulary), dtype=np.int64)
    for place, count in matched.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[place] = count
    weights = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * df + 1))) for df in holders.tolist()], dtype=np.int64)
    places = [np.searchsorted(vocabulary, own) for own in named]
    some = matched.where("id is not null and size(terms) > 0")
    return some.mapInArrow(_ranked(places, weights, texts, max(total, 1), k), "item int, doc long, score long")


def best_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item.

    Columns: ``item_col``, ``rank`` from 1, the document's id and ``score``;
    equal scores go by ascending id.

    Rows of ``items`` with one id, or without any, are one item with the terms
    of all its texts; an item without terms finds nothing. Documents with a
    null or empty text are never found, nor are those without an id, whose
    terms count in the statistics. A repeated document is listed each time.
    """
    spark = docs.sparkSession
    ship_code(spark)
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    asked = items.select(F.col(item_col).alias("item"), F.col(item_text_col).cast("string").alias("text")).where("text is not null")
    asked = written(asked.groupBy("item").agg(F.array_join(F.array_sort(F.collect_set("text")), " ").alias("text")), "items")
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    found = None
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        if not own:
            continue
        keys = spark.createDataFrame([(i, row["item"]) for i, row in enumerate(own)], f"item int, key {asked.schema['item'].dataType.simpleString()}")
        lists = _search_block(source, own, k)
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
        ranked = lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).join(keys, "item")
        ranked = ranked.select(F.col("key").alias(item_col), "rank", F.col("doc").alias(id_col), "score")
        found = ranked if found is None else found.unionByName(ranked)
    if found is None:
        return spark.createDataFrame([], f"{item_col} {asked.schema['item'].dataType.simpleString()}, rank int, {id_col} long, score long")
    return found
