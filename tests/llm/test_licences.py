"""Licence texts and notices in other layouts and spellings."""

from __future__ import annotations

import pytest

from scrubline.llm.licences import NAMES, TEXTS, full_texts, known_licences, licence_matches
from scrubline.llm.queries import licensed_documents


def test_whole_texts_and_lines(spark):
    wrapped = "MIT License\r\n\r\nCopyright (c) 2020 Some Holder\r\n\r\n" + " ".join(TEXTS["MIT"].split()).replace(". ", ".\r\n")
    texts = {
        wrapped: {(0, "MIT")},
        TEXTS["ISC"].upper(): {(0, "ISC")},
        "Some text.\nReleased under the terms of the MIT Licence!\nMore.": {(2, "MIT")},
        "This work is licensed under the GNU General Public License, version 3.": {(1, "GPL-3.0")},
        "distributed under GNU GPL v3": {(1, "GPL-3.0")},
        "Available under Creative Commons Attribution-NonCommercial 4.0 International": {(1, "CC-BY-NC-4.0")},
        "A licence is not the MIT License.": set(),
        TEXTS["MIT"] + " Except on Sundays.": set(),
        "x " * 200_000: set(),
        "": set(),
    }
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, None, "x"), (None, "Licensed under the ISC License", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, licence string")
    found = licence_matches(docs, known_licences(spark)).collect()
    for i, (text, expected) in enumerate(texts.items()):
        assert {(r["line"], r["licence"]) for r in found if r["doc_id"] == i} == expected, text[:60]
    assert [(r["line"], r["licence"]) for r in found if r["doc_id"] is None] == [(1, "ISC")]
    assert licence_matches(docs.limit(0), known_licences(spark)).count() == 0


def test_known_texts_stay_apart_and_can_be_added(spark):
    assert known_licences(spark).count() == len(NAMES) + len(TEXTS)
    own = spark.createDataFrame([("House-1", "You have permission\n to read this on weekdays.")], "licence string, text string")
    docs = spark.createDataFrame([(1, "YOU HAVE PERMISSION TO READ THIS, ON WEEKDAYS")], "doc_id long, text string")
    assert [r["licence"] for r in licence_matches(docs, known_licences(spark, own)).collect()] == ["House-1"]
    with pytest.raises(Exception, match="House-2"):
        known_licences(spark, spark.createDataFrame([("House-2", "Read this.")], "licence string, text string")).collect()


def test_documents_that_are_a_whole_licence_are_found(spark, tmp_path):
    texts = {(r["licence"], r["text"]) for r in full_texts(spark).collect()}
    assert {"0BSD", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"} == {k for k, _ in texts}
    # Each text with other line ends, and with a holder that is made up for the test.
    rows = [(i, k, "Copyright (c) 2020 Some Holder\n\n" + t.replace("[yyyy] [name of copyright owner]", "2020 Some Holder").replace("\n", "\r\n")) for i, (k, t) in enumerate(sorted(texts))]
    spark.createDataFrame(rows, "doc_id long, licence string, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {(r["doc_id"], r["licence"]) for r in licensed_documents(spark, str(tmp_path)).where("line = 0").collect()}
    assert found == {(i, k) for i, k, _ in rows}
