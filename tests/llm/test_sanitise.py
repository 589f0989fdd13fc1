"""Personal data spans against the plain patterns, and terms that reveal a value."""

from __future__ import annotations

import random
import re

from scrubline.llm.sanitise import KINDS, personal_data, sanitised

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in doubled) % 10 == 0


def holds(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    return {
        "email": True,
        "ip": kind != "ip" or all(int(x) <= 255 for x in value.split(".")),
        "card": 13 <= len(digits) <= 19 and luhn(digits),
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def plain_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text or "") if holds(k, m[0])]


#: Made-up values around every rule: overlaps, limits, failing checks, long runs.
ODD = [
    None, "", "a.b@c.d@e.f.g", "x@y", "a@b.c_d@e.f", "..@a.b", "a@b..c", "1.2.3.4.5.6.7.8", "999.1.1.1 0255.1.1.1 01.02.03.04",
    "4111 1111 1111 1111", "4111-1111-1111-1111 4111  1111", "0000000000000", "+1 (555) 123-4567", "+1 2", "++12345678901+123456789",
    "é😀 a@b.co 😀 10.0.0.1", "4" * 5000 + " 1", "a" * 200_000, "1 " * 50_000, "+1" + " " * 1000 + "x", "\na@b.c\n1.1.1.1\n",
]


def test_spans_equal_the_plain_patterns(spark):
    rng = random.Random(8)
    texts = ODD + ["".join(rng.choices("ab@.+-1 2(3)5_é", k=60)) for _ in range(600)]
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(texts)], "doc_id long, text string, kind string, row int")
    found = {r["doc_id"]: [(KINDS[s["kind"]], s["start"], s["end"]) for s in r["spans"]] for r in personal_data(docs).collect()}
    assert found.keys() == set(range(len(texts)))
    for i, text in enumerate(texts):
        assert [s for s in found[i] if s[0] != "term"] == plain_spans(text), text and text[:80]
    clean = sanitised(docs)
    assert clean.columns == docs.columns
    cleaned = {r["doc_id"]: r["text"] for r in clean.collect()}
    assert cleaned[0] is None
    assert cleaned[3] == "x@y"
    assert cleaned[ODD.index("é😀 a@b.co 😀 10.0.0.1")] == "é😀 <email> 😀 <ip>"


def test_terms_that_always_stand_by_a_value_are_found(spark):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(400)]

    def around(middle: str) -> str:
        return f"{' '.join(rng.choices(words, k=9))} {middle} {' '.join(rng.choices(words, k=9))}"

    # A made-up surname stands by one phone number in varying texts; another number moves between words.
    rows = [(i, around("call Kowalczyk +48 600 100 200 today")) for i in range(40)]
    rows += [(100 + i, around("+48 600 100 300")) for i in range(40)] + [(200 + i, around("call today")) for i in range(800)]
    rows += [(2000 + i, "One text many times, Wieczorek +48 600 100 400 only here") for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: {docs_text[s["start"] : s["end"]] for s in r["spans"] if KINDS[s["kind"]] == "term"} for r in personal_data(docs).collect() for docs_text in [dict(rows)[r["doc_id"]]]}
    assert all(found[i] == {"Kowalczyk"} for i in range(40))
    assert not any(found[i] for i in found if i >= 100)
    text = {r["doc_id"]: r["text"] for r in sanitised(docs).collect()}
    assert "call <term> <phone> today" in text[0]


def test_terms_far_from_a_value_and_in_a_repeated_signature_are_found(spark):
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(400)]

    def some(n: int) -> str:
        return " ".join(rng.choices(words, k=n))

    # Made-up surnames: one far from its phone number, one in a signature that is the same under every text.
    rows = [(i, f"Kowalczyk {some(12)} +48 600 100 200 {some(4)}") for i in range(40)]
    rows += [(100 + i, f"{some(16)}\nWieczorek, Long Street, +48 600 100 400") for i in range(40)]
    rows += [(200 + i, some(18)) for i in range(800)]
    text = {r["doc_id"]: r["text"] for r in sanitised(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(text[i].startswith("<term> ") for i in range(40))
    assert not any("Wieczorek" in text[100 + i] for i in range(40))
    assert not any("<term>" in text[200 + i] for i in range(800))


def test_terms_within_an_address_leave_no_part_of_it(spark):
    rng = random.Random(10)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(400)]
    # A made-up company and surname stand by made-up addresses that hold them.
    middles = ["Acme jmiller@acme.com", "Miller miller@acme.com"]
    rows = [(i, f"{' '.join(rng.choices(words, k=9))} {middles[i % 2]} {' '.join(rng.choices(words, k=9))}") for i in range(80)]
    rows += [(100 + i, " ".join(rng.choices(words, k=18))) for i in range(800)]
    text = {r["doc_id"]: r["text"] for r in sanitised(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(" <term> <email> " in text[i] and "@" not in text[i] for i in range(80))


def test_rows_without_id_and_repeated_rows(spark):
    rows = [(None, "a@b.c"), (None, None), (3, "q@w.e"), (3, "q@w.e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(len(r["spans"]) for r in personal_data(docs).collect()) == [0, 1, 1, 1]
    assert sanitised(docs).count() == 4
    assert personal_data(docs.limit(0)).count() == sanitised(docs.limit(0)).count() == 0
