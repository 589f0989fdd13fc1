"""Near duplicates against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from scrubline.llm.near_dedup import near_duplicates, without_near_duplicates
from scrubline.llm.shingles import shingle_sets


def plain_set(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def plain_components(rows: dict[int, str | None], percent: int = 85) -> dict[int, int]:
    sets, label = {k: plain_set(t) for k, t in rows.items()}, {k: k for k in rows}

    def root(k: int) -> int:
        return k if label[k] == k else root(label[k])

    for a in rows:
        for b in rows:
            both = len(sets[a] & sets[b])
            if a < b and sets[a] and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                label[high] = low
    return {k: root(k) for k in rows}


def edited_copies(seed: int, originals: int, copies: int) -> dict[int, str]:
    """Made-up texts: a few originals, one of them with many copies that have some words changed."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(3000)]
    texts = [[rng.choice(words) for _ in range(rng.choice((7, 12, 60, 150)))] for _ in range(originals)]
    for i in range(copies):
        base = list(texts[0] if i % 3 else rng.choice(texts))
        for _ in range(rng.randint(0, 4)):
            base[rng.randrange(len(base))] = rng.choice(words)
        texts.append(base)
    rng.shuffle(texts)
    return {i: " ".join(t) for i, t in enumerate(texts)}


def test_components_equal_all_pairs_with_a_large_group_of_copies(spark):
    rows = edited_copies(3, 40, 260)
    rows |= {1000: None, 1001: "", 1002: " \t\n", 1003: "one two", 1004: "ONE  two", 1005: "one two three", 1006: "É a", 1007: "é a"}
    found = near_duplicates(spark.createDataFrame(list(rows.items()), "doc_id long, text string").repartition(5)).collect()
    expected = plain_components(rows)
    assert {r["doc_id"]: r["component_id"] for r in found} == expected
    assert {r["doc_id"]: r["n_shingles"] for r in found} == {k: len(plain_set(t)) for k, t in rows.items()}
    assert {r["doc_id"] for r in found if r["kept"]} == {k for k, v in expected.items() if k == v}


def test_rows_without_id_repeated_rows_and_other_columns(spark):
    # "n", "mark" and "id" are also names that the operator uses inside.
    rows = [(None, "a b c d e f", 1, "x", 5), (None, "a b c d e f", 2, "y", 6), (4, "a b c d e f", 3, "z", 7), (4, "a b c d e f", 3, "z", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int, mark string, id int")
    found = near_duplicates(docs).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in found) == [(0, 0, True)] * 2 + [(4, 4, True)] * 2
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["n"] for r in kept.collect()) == [1, 2, 3]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_shingle_sets_of_very_long_and_odd_texts():
    texts = ["x " * 400_000, None, "", "Ab c\x0bD e\x0cF g\x1ch", "word" * 300_000, "a b c d e"]
    sizes = [len(s) for s in shingle_sets(pa.array(texts))]
    assert sizes == [len(plain_set(t)) for t in texts]
    again = list(shingle_sets(pa.array(["AB c D e f G", "ab C d E F g"])))
    assert np.array_equal(*again)
