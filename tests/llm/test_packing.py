"""Packed documents against the tokenizer itself, and the plan against the lower bound."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from scrubline.llm.packing import configure, pack_documents, plan_large, plan_small
from scrubline.llm.tokens import token_ids

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_vocabulary = pytest.mark.skipif(not os.path.exists(FILE), reason="TOKENIZER_DIR names no vocabulary")

ODD = [None, "", " ", "\n\n a\tb  c\n", "x<|endoftext|> y", "a  b　 c", "don't 've", "日本 語 🙂🙂", "word " * 9000, "\x00é"]


def check_layout(rows, texts: dict, capacity: int) -> int:
    """Every text comes back from its pieces, and sequences are gapless; returns the number of sequences."""
    tokenizer = Tokenizer.from_file(FILE)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert pieces.keys() == texts.keys()
    for key, text in texts.items():
        own = sorted(pieces[key], key=lambda r: r["piece"])
        ids = [i for r in own for i in np.frombuffer(r["ids"], "<u4").tolist()]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r["piece"] for r in own] == list(range(len(own)))
        assert [r["start"] for r in own] == np.cumsum([0, *[r["length"] for r in own]])[:-1].tolist()
        assert all(r["length"] == capacity for r in own[1:])
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


@needs_vocabulary
def test_documents_come_back_from_their_sequences(spark):
    rng = random.Random(1)
    texts = dict(enumerate(ODD + [" ".join(["token"] * int(rng.expovariate(1 / 60))) for _ in range(500)]))
    docs = spark.createDataFrame([(k, t, k) for k, t in texts.items()], "doc_id long, text string, key int")
    with open(FILE, encoding="utf-8") as file:
        vocabulary = file.read()
    rows = pack_documents(docs, vocabulary, capacity=256).collect()
    used = check_layout(rows, texts, 256)
    assert used <= 1.02 * -(-sum(r["length"] for r in rows) // 256) + 1
    assert pack_documents(docs.limit(0), vocabulary).count() == 0
    twice = spark.createDataFrame([(None, "a"), (None, "a"), (1, "b"), (1, "b")], "doc_id long, text string")
    assert pack_documents(twice, vocabulary).count() == 4


@needs_vocabulary
def test_white_space_of_any_length_is_encoded():
    with open(FILE, encoding="utf-8") as file:
        vocabulary = file.read()
    tokenizer = Tokenizer.from_file(FILE)
    for run in (" ", "\n", " \n\u3000"):
        for text in (f"a{run * 10_000}b", f"a {run * 10_000}", f"{run * 10_000}<|endoftext|>{run * 9_000} c"):
            assert token_ids(vocabulary, text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert len(token_ids(vocabulary, f"a{run * 2_000_000}b")) > 10_000


def lengths_of(rng: random.Random, n: int, kind: str) -> dict[int, int]:
    out: dict = defaultdict(int)
    for _ in range(n):
        out[{"even": rng.randint(1, 100), "large": rng.randint(34, 100), "same": 51, "small": rng.randint(1, 9)}[kind]] += 1
    return dict(out)


@pytest.mark.parametrize("kind", ["even", "large", "same", "small"])
def test_plan_places_every_piece_once(kind):
    lengths = lengths_of(random.Random(2), 5000, kind)
    large, small = ({k: n for k, n in lengths.items() if (k > 33) == big} for big in (True, False))
    segments, sequences = plan_large(large, 100)
    fill = np.zeros(sequences, dtype=int)
    for rank, size in enumerate(sorted((s for s, n in large.items() for _ in range(n)), reverse=True)):
        first, sequence, each = segments[np.searchsorted(segments[:, 0], rank, side="right") - 1]
        fill[sequence + (rank - first) // each] += size
    assert fill.max(initial=0) <= 100
    room = sorted(100 - fill)
    segments = plan_small(small, {r: room.count(r) for r in set(room)}, 100)
    bins: dict = defaultdict(int, {i: 100 - r for i, r in enumerate(room)})
    for rank, size in enumerate(sorted((s for s, n in small.items() for _ in range(n)), reverse=True)):
        first, start, each = segments[np.searchsorted(segments[:, 0], rank, side="right") - 1]
        bins[start + (rank - first) // each] += size
    assert max(bins.values()) <= 100
    total = sum(k * n for k, n in lengths.items())
    assert sum(bins.values()) == total
    if kind in ("even", "small"):
        assert len(bins) <= 1.01 * total / 100 + 1


def test_configurations_use_every_size():
    found = configure([60, 40, 25], [10, 10, 10], 100)
    assert [sum(use.get(g, 0) * times for use, times in found) for g in range(3)] == [10, 10, 10]
    assert all(sum([60, 40, 25][g] * n for g, n in use.items()) <= 100 for use, _ in found)
