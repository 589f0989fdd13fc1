"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import corpus_pipeline


def test_documents_that_share_four_fifths_are_near_duplicates(spark):
    words = [f"w{i}" for i in range(104)]
    # Of 100 shingles each, the second text shares 90 with the first (82% of the union), the third 85 (74%).
    texts = [words, words[:94] + [f"x{i}" for i in range(10)], [f"y{i}" for i in range(15)] + words[15:]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.near_duplicates(spark, docs, "").collect()) == [0, 2]
