"""The mix of sources against targets worked out step by step."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from scrubline.llm.mixing import fair_mix, mixed_documents


def plain_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    names = sorted(k for k in sizes if k is not None) + [None] * (None in sizes)
    weight = {k: (3, 1, 2)[i % 3] for i, k in enumerate(names)}
    target, free = {}, set(names)
    while free:
        left = 1.5 * sum(sizes.values()) - sum(target.values())
        share = {k: left * weight[k] / sum(weight[x] for x in free) for k in free}
        over = [k for k in free if share[k] > 2 * sizes[k]]
        target |= {k: 2.0 * sizes[k] for k in over} or share
        free = free - set(over) if over else set()
    return target


def made_up_documents(n: int = 3000):
    """A third of the documents come from one source, and some have no source or no text."""
    rng = random.Random(5)
    for i in range(n):
        source = "hot" if rng.random() < 0.33 else rng.choice(["a", "b", "Z", "é", None, "tiny"] if i % 50 == 0 else ["a", "b", "Z", None])
        yield i, " ".join(["w"] * rng.randint(0, 80)) if i % 97 else None, source, i


def test_mix_meets_its_targets(spark):
    rows = list(made_up_documents())
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int").repartition(7)
    found = fair_mix(docs, carry=["doc_id", "source"]).select("row.*", "size", "source_size", "target", "copies").collect()
    sizes: dict = defaultdict(int)
    for _, text, source, _ in rows:
        sizes[source] += len((text or "").split())
    targets, taken = plain_targets(sizes), defaultdict(int)
    for r in found:
        assert (r["source_size"], r["copies"] <= 2) == (sizes[r["source"]], True)
        assert r["target"] == pytest.approx(targets[r["source"]])
        taken[r["source"]] += r["size"] * r["copies"]
    assert len(found) == len(rows)
    assert all(abs(taken[k] - targets[k]) <= 40 for k in targets)
    again = fair_mix(docs.repartition(3), carry=["doc_id"]).select("row.doc_id", "copies").collect()
    assert sorted((r["doc_id"], r["copies"]) for r in again) == sorted((r["doc_id"], r["copies"]) for r in found)


def test_mixed_documents_keep_their_columns_and_order_of_time(spark):
    rows = list(made_up_documents(400))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    copies = {r["doc_id"]: r["copies"] for r in fair_mix(docs, carry=["doc_id"]).select("row.doc_id", "copies").collect()}
    sources = [r["source"] for r in mixed.collect()]
    assert len(sources) == sum(copies.values())
    # Sources interleave: the largest one is present in every part of the mix.
    assert all("hot" in sources[i : i + 60] for i in range(0, len(sources) - 60, 60))


def test_empty_and_wordless_tables(spark):
    schema = "doc_id long, text string, source string"
    assert fair_mix(spark.createDataFrame([], schema)).count() == 0
    rows = fair_mix(spark.createDataFrame([(None, None, None), (None, None, None), (1, " ", "a")], schema)).collect()
    assert [(r["size"], r["target"]) for r in rows] == [(0, 0.0)] * 3
