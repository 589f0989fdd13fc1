"""Importance resampling against a plain calculation of the same scores."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scrubline.llm.resampling import _features, cutoff, resample
from scrubline.llm.terms import terms_of

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
ODD = [None, "", " .,;", "one", "Two words", "ÀÉ ß1 日本語 🙂🙂", "a\x00b_c-d", "x" * 700 + " y " + "z" * 3000, "w" * 255 + " " + "v" * 256 + " " + "u" * 257]


def plain_features(text: str | None) -> list[str]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain_resample(docs: list[tuple], target: list[str], percent: int, buckets: int) -> dict:
    """Every document's features, weight, score and rank, one by one."""

    def hashed(text):
        return [zlib.crc32(f.encode()) % buckets for f in plain_features(text)]

    corpus, wanted = Counter(), Counter()
    for _, text in docs:
        corpus.update(hashed(text))
    for text in target:
        wanted.update(hashed(text))
    in_corpus, in_target = corpus.total() + buckets, wanted.total() + buckets
    found, fit = {}, []
    for key, text in docs:
        own = hashed(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * in_corpus / ((corpus[b] + 1) * in_target))) for b in own)
        h = int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        found[key] = [len(own), weight, score, None]
        if (len(own) + 3) // 3 >= 20:
            fit.append((-score, key))
    for rank, (_, key) in enumerate(sorted(fit)[: percent * len(fit) // 100], 1):
        found[key][3] = rank
    return found


def test_hashed_features_are_those_of_the_words():
    for terms in terms_of(pa.array(ODD)):
        got = Counter()
        for bucket, owner in _features(terms, 1 << 31):
            got.update(zip(owner.tolist(), bucket.tolist(), strict=True))
        assert got == Counter((i, zlib.crc32(f.encode()) % (1 << 31)) for i, t in enumerate(ODD) for f in plain_features(t))


@pytest.mark.parametrize("percent", [5, 60, 100])
def test_scores_and_ranks(spark, percent):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    docs = [(i, " ".join(rng.choices(words[: 20 + i % 280], k=rng.randint(0, 90)))) for i in range(1500)]
    docs += [(5000 + i, t) for i, t in enumerate(ODD)]
    target = [" ".join(rng.choices(words[:40], k=30)) for _ in range(50)] + [None]
    rows = spark.createDataFrame([(k, t, k) for k, t in docs], "doc_id long, text string, weight long").repartition(7)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = {r["doc_id"]: list(r)[1:] for r in resample(rows, wanted, percent, buckets=500).collect()}
    assert got == plain_resample(docs, target, percent, 500)


def test_repeated_and_missing_rows(spark):
    text = "word " * 25
    docs = spark.createDataFrame([(1, text)] * 60 + [(None, text)] * 20 + [(2, None)], "doc_id long, text string")
    target = docs.select("text")
    found = resample(docs, target, percent=50).collect()
    assert len(found) == 81
    assert sorted(r["rank"] for r in found if r["rank"]) == list(range(1, 41))
    assert resample(docs.limit(0), target).count() == 0
    assert resample(docs, target.limit(0)).where("rank is not null").count() == 4


def test_cutoff_among_many_equal_scores(spark):
    falling = np.random.default_rng(1).integers(0, 4, 20_000) - 2
    rows = [(int(f), i // 3, i) for i, f in enumerate(falling)]
    scores = spark.createDataFrame(rows, "falling long, key long, row long")
    ordered = sorted(rows)
    for count in (1, 5_000, 19_999, 20_000):
        assert cutoff(scores, count) == ordered[count - 1]
    assert cutoff(scores.where(F.col("row") == 7), 1) == rows[7]
