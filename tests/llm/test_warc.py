"""Pages come back from the archives they were written to."""

from __future__ import annotations

import gzip
import pathlib

import pytest

from scrubline.llm.storage import scratch_path
from scrubline.llm.warc import payload_digest, read_archives, read_records, record, write_archives

ROWS = [
    (1, "https://a.example/x y", "<p>é</p>"),
    (2, None, "<p>é</p>"),
    (5, "https://b.example/", "<p>é</p>"),
    (3, "u", None),
    (4, "u", ""),
    (6, "u", "WARC/1.1\r\n\r\n\x1f\x8b" + "long " * 200_000),
    (None, "u", "no id"),
    (None, "u", "<p>é</p>"),
    (7, "u", "twice"),
    (7, "u", "twice"),
]


def test_round_trip(spark):
    path = scratch_path(spark, "test-archives")
    write_archives(spark.createDataFrame(ROWS, "page_id long, url string, html string").selectExpr("*", "1 as digest", "2 as n").repartition(3), path)
    found = read_archives(spark, path).collect()
    kind = sorted((r["page_id"] or 0, r["record_type"], r["refers_to"] or 0) for r in found)
    assert kind == [
        (0, "response", 0), (0, "revisit", 5), (1, "revisit", 5), (2, "revisit", 5), (3, "revisit", 4), (4, "response", 0),
        (5, "response", 0), (6, "response", 0), (7, "response", 0), (7, "response", 0),
    ]
    html = {r[0]: (r[2] or "").encode() for r in ROWS if r[0]}
    for r in found:
        if r["page_id"]:
            payload = html[r["page_id"]]
            assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), payload_digest(payload))
            assert r["record_type"] == "revisit" or bytes(r["payload"]) == payload
    # Any gzip reader reads the archives.
    files = [p for p in pathlib.Path(path.removeprefix("file:")).glob("part-*")]
    assert sum(gzip.decompress(p.read_bytes()).count(b"WARC-Record-ID: ") for p in files) == len(ROWS)


def test_short_payloads_are_all_responses_and_empty_tables_work(spark):
    pages = spark.createDataFrame(ROWS, "page_id long, url string, html string")
    path = scratch_path(spark, "test-archives")
    write_archives(pages, path, least_bytes=10)
    assert read_archives(spark, path, keep_payload=False).where("record_type = 'revisit'").count() == 0
    path = scratch_path(spark, "test-archives")
    write_archives(pages.limit(0), path)
    assert read_archives(spark, path).count() == 0


def test_damaged_archives_are_refused():
    whole = record(1, "u", b"payload", payload_digest(b"payload"), None, "2020-01-01T00:00:00Z")
    assert [block.endswith(b"payload") for _, block in read_records(memoryview(whole * 3))] == [True] * 3
    with pytest.raises(ValueError, match="ends within"):
        list(read_records(memoryview(whole + whole[:-30])))
    with pytest.raises(ValueError, match="not a WARC record"):
        list(read_records(memoryview(gzip.compress(b"hello\r\n\r\n"))))
