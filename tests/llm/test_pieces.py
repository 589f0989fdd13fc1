"""Piece ids and decoded texts against the sentencepiece library itself."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece

from scrubline.llm import pieces
from scrubline.llm.pieces import PieceEncoder, decode_documents, encode_documents

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(FILE), reason="TOKENIZER_DIR names no model")

ODD = [
    "", " ", "  a  b ", "▁▁ a ▁b", " " * 1000 + "x", " \n\n\t\t  ==== ---- ....... !!!!!", "ﬁ Ａ é é́ 日本語 한국어 ไทย 🙂🙂",
    "<s>a</s><0x0A><unk>", "a\x00b", "a" * 5000, "ab" * 3000, "x" * 199 + " " + "y" * 201 + " z",
]


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(FILE, "rb") as file:
        return file.read()


def made_up_texts(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    alphabets = ("ab \n-=", "etaoinsh▁ TH", "".join(map(chr, [*range(32, 500), *range(0x4E00, 0x4E80), *range(0x1F600, 0x1F640)])))
    return ["".join(rng.choices(rng.choice(alphabets), k=rng.randint(1, 300))) for _ in range(n)]


@pytest.mark.parametrize("group", [1 << 20, 50])
def test_ids_equal_the_librarys(model, monkeypatch, group):
    monkeypatch.setattr(pieces, "GROUP_CHARS", group)
    own, library = PieceEncoder(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = ODD + made_up_texts(1, 1500)
    ids, offsets = own.encode(texts)
    for i, text in enumerate(texts):
        assert ids[offsets[i] : offsets[i + 1]].tolist() == library.encode(text), text


def test_documents_go_to_ids_and_back(spark, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = [None, *ODD, *made_up_texts(2, 60), None]
    docs = spark.createDataFrame([(i or None, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, ids int").repartition(3)
    encoded = encode_documents(docs.unionByName(docs.limit(5)), model)
    rows = decode_documents(encoded, model).collect()
    assert len(rows) == len(texts) + 5
    for row in rows:
        ids = library.encode(texts[row["doc_id"] or 0] or "")
        assert row["ids"] == ids and row["text"] == (library.decode(ids) if ids else "")
    assert decode_documents(encode_documents(docs.limit(0), model), model).count() == 0
    missing = spark.createDataFrame([(1, None)], "doc_id long, ids array<int>")
    assert decode_documents(missing, model).first()["text"] == ""
