"""Importance resampling: documents drawn so that the sample reads like a target text collection.

Runs of one to three words are hashed into buckets. A bucket's gain is the
logarithm of how much more common it is in the target than in the corpus; a
document's weight is the sum of its gains. Adding Gumbel noise to the weights
and taking the highest scores draws documents without replacement in
proportion to their importance.

Gains are an array that every task holds, so texts stay where they are: one
pass counts buckets, a second one adds up gains. The cutoff of the draw is
bracketed by a quantile sketch; exact counts outside validate the bracket, and
only the rows inside are sorted to find it.
"""

from __future__ import annotations

import functools
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubline.llm.storage import ship_code, written
from scrubline.llm.terms import Terms, terms_of
from scrubline.operators.sequence import assign_sequence_ids

BUCKETS = 10_000
SEED = 42

#: Documents with fewer words are scored but never drawn.
LEAST_WORDS = 20

#: How far the brackets of the cutoff reach on either side of it, as shares of all rows; the last holds every row.
MARGINS = (0.001, 0.01, 0.1, 1.0)

#: Lengths that one table look-up can advance a checksum by.
_STEPS = 256


@functools.cache
def _checksum_tables() -> tuple[np.ndarray, np.ndarray]:
    """CRC-32 step per byte, and per number of appended bytes what each byte of a checksum turns into."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, step >> 1 ^ np.uint32(0xEDB88320), step >> 1)
    shifts = np.empty((_STEPS, 4, 256), dtype=np.uint32)
    shifts[0] = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    for n in range(1, _STEPS):
        shifts[n] = step[shifts[n - 1] & 0xFF] ^ shifts[n - 1] >> 8
    return step, shifts


def _advanced(crc: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What checksums contribute to those of texts that go on for ``length`` more bytes."""
    _, shifts = _checksum_tables()
    flat, out, left = shifts.reshape(-1), crc, length
    while True:
        at = np.minimum(left, _STEPS - 1) * 1024
        out = flat[at + (out & 0xFF)] ^ flat[at + 256 + (out >> 8 & 0xFF)] ^ flat[at + 512 + (out >> 16 & 0xFF)] ^ flat[at + 768 + (out >> 24)]
        if not len(left) or left.max() < _STEPS:
            return out
        left = np.maximum(left - (_STEPS - 1), 0)


def _word_checksums(terms: Terms) -> np.ndarray:
    """CRC-32 of every word, one character position of all words at a time."""
    step, _ = _checksum_tables()
    length = terms.ends - terms.starts
    order = np.argsort(-length, kind="stable")
    place, size = terms.starts[order], length[order]
    crc = np.full(len(order), 0xFFFFFFFF, dtype=np.uint32)
    long = int(np.searchsorted(-size, -_STEPS, side="right"))
    going = np.searchsorted(-size, -np.arange(min(_STEPS, int(size[0]) if len(size) else 0)), side="left")
    for i, stop in enumerate(going):
        part = crc[long:stop]
        crc[long:stop] = step[(part ^ terms.data[place[long:stop] + i]) & 0xFF] ^ part >> 8
    out = np.empty_like(crc)
    out[order] = ~crc
    for i in order[:long]:
        out[i] = zlib.crc32(terms.data[terms.starts[i] : terms.ends[i]])
    return out


def _features(terms: Terms, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bucket and text of every run of one, two and three words."""
    word, owner = _word_checksums(terms), terms.owner
    yield word % buckets, owner
    length = terms.ends - terms.starts + 1
    space = np.full(len(word), zlib.crc32(b" "), dtype=np.uint32)
    spaced = _advanced(space, length - 1) ^ word
    run = word
    for i in (1, 2):
        run = _advanced(run[:-1], length[i:]) ^ spaced[i:]
        own = owner[i:] == owner[:-i] if len(owner) > i else np.zeros(0, dtype=bool)
        yield run[own] % buckets, owner[i:][own]


def _counted(buckets: int):
    """Arrow function: texts to the number of features in each bucket, added up within the task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for terms in terms_of(batch.column(0)):
                for bucket, _ in _features(terms, buckets):
                    total += np.bincount(bucket, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used])], names=["bucket", "count"])

    return run


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of the texts, the only column, fall into each bucket."""
    found = texts.mapInArrow(_counted(buckets), "bucket long, count long").groupBy("bucket").agg(F.sum("count")).collect()
    total = np.zeros(buckets, dtype=np.int64)
    for bucket, count in found:
        total[bucket] = count
    return total


def gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target over that in the corpus, smoothed by one."""
    in_target, in_corpus = float(target.sum() + len(target)), float(corpus.sum() + len(corpus))
    ratios = ((t + 1) * in_corpus / ((s + 1) * in_target) for t, s in zip(target.tolist(), corpus.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], dtype=np.int64)


def _weighed(gain: np.ndarray):
    """Arrow function: id and text to the number of words and features and the sum of gains."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, features, weight = (np.zeros(len(batch), dtype=np.int64) for _ in range(3))
            for terms in terms_of(batch.column(1)):
                rows = slice(terms.first, terms.first + terms.texts)
                words[rows] = np.bincount(terms.owner, minlength=terms.texts)
                for bucket, owner in _features(terms, len(gain)):
                    features[rows] += np.bincount(owner, minlength=terms.texts)
                    # Sums of whole numbers below 2**53 are exact in doubles.
                    weight[rows] += np.bincount(owner, gain[bucket], minlength=terms.texts).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words), pa.array(features), pa.array(weight)], names=["id", "n_words", "n_features", "weight"]
            )

    return run


def noise(key: Column, seed: int = SEED) -> Column:
    """Gumbel noise in thousandths, drawn from a hash of seed and key, so that a rerun draws the same."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def cutoff(scores: DataFrame, count: int) -> tuple[int, int, int]:
    """``falling``, ``key`` and ``row`` of the row at place ``count`` in ascending order of the three.

    ``count`` lies between 1 and the number of rows. The sketch proposes
    brackets around the place, counts show which really hold it, and the
    narrowest of those is put in order.
    """
    rows = scores.count()
    shares = [(max(count / rows - m, 0.0), min(count / rows + m, 1.0)) for m in MARGINS]
    edges = scores.agg(F.percentile_approx("falling", [s for pair in shares for s in pair], 10_000)).first()[0]
    brackets = list(zip(edges[::2], edges[1::2], strict=True))
    outside = [F.count_if(F.col("falling") < low) for low, _ in brackets] + [F.count_if(F.col("falling") <= high) for _, high in brackets]
    counted = scores.agg(*outside).first()
    held = [(below, low, high) for below, upto, (low, high) in zip(counted, counted[len(brackets) :], brackets) if below < count <= upto]
    below, low, high = held[0] if held else (0, None, None)
    inside = scores if low is None else scores.where(F.col("falling").between(low, high))
    ordered = assign_sequence_ids(inside.select("falling", "key", "row"), "falling", "place")
    return tuple(ordered.where(F.col("place") == count - below).select("falling", "key", "row").first())


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_col: str = "text",
    buckets: int = BUCKETS,
    seed: int = SEED,
) -> DataFrame:
    """Score of every document, and the ``rank`` of those drawn.

    ``percent`` of the documents with at least ``LEAST_WORDS`` words are
    drawn, highest ``score`` first; equal scores go by ascending id. Returns
    one row per row of ``docs``: the id, ``n_features``, ``weight``,
    ``score`` and ``rank`` (null if not drawn).

    A null or empty text has no features and weight 0, and is never drawn. A
    row without an id comes after all others of its score. Repeated rows are
    scored alike and drawn one by one. Without target texts every bucket
    counts as unseen there. Other columns of ``docs`` are not read.
    """
    ship_code(docs.sparkSession)
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    gain = gains(bucket_counts(target.select(F.col(target_col).cast("string")), buckets), bucket_counts(source.select("text"), buckets))
    weighed = source.mapInArrow(_weighed(gain), "id long, n_words long, n_features long, weight long")
    score = F.col("weight") + noise(F.col("id"), seed)
    scored = written(weighed.withColumn("score", score).withColumn("row", F.monotonically_increasing_id()), "importance")

    falling, key = (-F.col("score")).alias("falling"), F.coalesce("id", F.lit((1 << 63) - 1)).alias("key")
    fit = scored.where(F.col("n_words") >= LEAST_WORDS).select(falling, key, "row", "id", "n_features", "weight", "score")
    count = percent * fit.count() // 100
    if not count:
        return _named(scored.withColumn("rank", F.lit(None).cast("long")), id_col)
    last = F.struct(*(F.lit(v).cast("long").alias(n) for n, v in zip(("falling", "key", "row"), cutoff(fit, count), strict=True)))
    drawn = assign_sequence_ids(fit.where(F.struct("falling", "key", "row") <= last), "falling", "rank")
    place = F.struct(falling, key, F.col("row"))
    others = scored.where((F.col("n_words") < LEAST_WORDS) | (place > last)).withColumn("rank", F.lit(None).cast("long"))
    return _named(drawn, id_col).unionByName(_named(others, id_col))


def _named(rows: DataFrame, id_col: str) -> DataFrame:
    return rows.select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")
