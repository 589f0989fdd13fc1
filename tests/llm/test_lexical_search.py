"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from scrubline.llm import lexical_search
from scrubline.llm.lexical_search import _by_mask, best_documents

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_search(docs: list[tuple], items: dict, k: int) -> set[tuple]:
    held = [(key, Counter(terms(text))) for key, text in docs]
    texts, total = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    found = set()
    for item, text in items.items():
        scores = Counter()
        for term in set(terms(text)):
            df = sum(term in c for _, c in held)
            weight = math.floor(1000 * math.log((2 * texts + 2) / (2 * df + 1)))
            for key, c in held:
                if term in c:
                    m = 50 + 50 * c.total() * texts // total
                    scores[key] += weight * (10**9 * c[term] // (1000 * c[term] + 20 * m))
        ranked = sorted((-s, key) for key, s in scores.items() if s > 0)[:k]
        found |= {(item, i, key, -s) for i, (s, key) in enumerate(ranked, 1)}
    return found


@pytest.mark.parametrize("block", [256 << 10, 300])
def test_lists_equal_a_full_comparison(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block)
    rng = random.Random(4)
    words = [f"t{int(rng.paretovariate(0.7))}" for _ in range(4000)]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(0, 60)))) for i in range(1200)]
    docs += [(i + 5000, docs[7][1]) for i in range(40)]  # many equal scores
    docs += [(9000, None), (9001, " ,. "), (9002, "T1 É t2_t3 日本 " * 20_000), (9003, "É 日本")]
    items = {i: " ".join(rng.choices(words, k=rng.choice([3, 20, 90]))) for i in range(25)}
    items |= {100: "é 日本 É", 101: "", 102: "nowhere", 103: "T1, t1"}
    rows = spark.createDataFrame([(k, t, 1) for k, t in docs], "doc_id long, text string, score int").repartition(5)
    asked = spark.createDataFrame(list(items.items()), "item_id long, text string")
    assert {tuple(r) for r in best_documents(rows, asked, k=12).collect()} == plain_search(docs, items, 12)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "red fox"), (1, "red fox"), (None, "red fox"), (2, "blue jay"), (3, "owl")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "fox"), ("a", "jay"), (None, "fox"), ("b", None)], "item_id string, text string")
    found = [(r["item_id"], r["rank"], r["doc_id"]) for r in best_documents(docs, items).collect()]
    assert sorted(found, key=str) == sorted([("a", 1, 2), ("a", 2, 1), ("a", 3, 1), (None, 1, 1), (None, 2, 1)], key=str)
    assert best_documents(docs.limit(0), items).count() == 0
    assert best_documents(docs, items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


def test_columns_are_grouped_by_all_their_bits():
    present = np.random.default_rng(2).random((130, 500)) < 0.01
    present[:, 250:] = present[:, :250]
    first, group = _by_mask(present)
    assert len(first) == len({c.tobytes() for c in present.T})
    assert (present[:, first[group]] == present).all()
