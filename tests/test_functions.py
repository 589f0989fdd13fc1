"""Column expressions on small hand-written values, including the awkward ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from scrubline.functions.dates import completed_years, iso_text_of_store_day, parse_store_day
from scrubline.functions.text import (
    EMAIL_PATTERN,
    is_missing,
    is_padded,
    name_form,
    normal_form,
    strip_all_alias_markers,
    strip_last_alias_marker,
    utf8_hex,
)
from scrubline.operators.repair import blank_to_null, clamped_min, filled, standardized_phone
from scrubline.plans import retail


def values(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_trim_removes_only_ascii_spaces(spark):
    rows = [(" a ",), ("a ",), ("\ta",), ("a",), (None,), ("   ",)]
    got = values(spark, rows, "v string", F.struct(normal_form("v"), is_padded("v"), is_missing("v")))
    assert [tuple(g) for g in got] == [
        ("a", True, False),
        ("a ", False, False),
        ("\ta", False, False),
        ("a", False, False),
        (None, None, True),
        ("", True, True),
    ]


def test_email_pattern_is_anchored_at_the_very_end(spark):
    # Made-up addresses for the test.
    rows = [("jan@example.pl",), ("jan@example.pl\n",), ("jan.example.pl",), ("jan@example",), (" jan@example.pl",)]
    assert values(spark, rows, "e string", F.col("e").rlike(EMAIL_PATTERN)) == [True, False, False, False, False]


def test_store_dates_read_day_first_and_reject_impossible_days(spark):
    rows = [("2025-02-03",), ("03.02.2025",), ("03/02/2025",), ("31.02.2025",), ("2025-13-01",), ("3.2.2025",), ("brak daty",), (None,)]
    days = values(spark, rows, "d string", parse_store_day("d"))
    assert days == [dt.date(2025, 2, 3)] * 3 + [None] * 5
    text = values(spark, rows, "d string", iso_text_of_store_day("d"))
    assert text == ["2025-02-03"] * 3 + ["31.02.2025", "2025-13-01", "3.2.2025", "brak daty", None]


def test_completed_years_counts_leap_day_birthdays_on_first_of_march(spark):
    rows = [(dt.date(2008, 2, 29),), (dt.date(2008, 8, 19),), (dt.date(2008, 8, 20),), (dt.date(2027, 1, 1),), (dt.date(2028, 9, 1),)]
    got = values(spark, rows, "b date", completed_years("b", dt.date(2026, 2, 28)))
    assert got[0] == 17
    got = values(spark, rows, "b date", completed_years("b", dt.date(2026, 3, 1)))
    assert got[0] == 18
    got = values(spark, rows, "b date", completed_years("b", retail.AS_OF))
    assert got == [18, 18, 17, 0, -2]


def test_phone_standardisation(spark):
    # Made-up phone numbers for the test.
    rows = [("0048 501 234 567",), ("501-234-567",), ("tel. 501234567",), ("",), (None,), (" ",), ("unknown",), ("12345",), ("+1 212 555 0199 123",)]
    got = values(spark, rows, "p string", standardized_phone("p"))
    assert got == ["+48501234567", "+48501234567", "+48501234567", "unknown", "unknown", " ", "unknown", "12345", "+48550199123"]
    again = values(spark, [(g,) for g in got], "p string", standardized_phone("p"))
    assert again == got


def test_small_repairs_keep_null(spark):
    rows = [(-3,), (0,), (5,), (None,)]
    assert values(spark, rows, "s int", clamped_min("s", 0)) == [0, 0, 5, None]
    rows = [("",), ("  ",), (" card",), (None,)]
    assert values(spark, rows, "p string", blank_to_null("p")) == [None, None, " card", None]
    assert values(spark, rows, "p string", filled("p", "x")) == ["x", "  ", " card", "x"]


def test_category_lookup_trims_lowers_and_keeps_the_unknown(spark):
    decomposed = "moda me\u0328ska"
    rows = [(" ELEKTRONIKA ",), ("MODA M\u0118SKA",), ("women fashion",), (decomposed,), ("Zabawki",), (None,), ("",)]
    got = values(spark, rows, "c string", retail.canonical_category("c"))
    assert got == ["Elektronika", "Moda m\u0119ska", "Moda damska", decomposed, "Zabawki", None, ""]


def test_alias_markers(spark):
    rows = [("x_dup_dup@h.pl",), ("x_dup@h.pl",), ("x@h.pl",), ("x_dupa@h.pl",)]
    assert values(spark, rows, "e string", strip_last_alias_marker("e")) == ["x_dup@h.pl", "x@h.pl", "x@h.pl", "x_dupa@h.pl"]
    assert values(spark, rows, "e string", strip_all_alias_markers("e")) == ["x@h.pl", "x@h.pl", "x@h.pl", "x_dupa@h.pl"]


def test_hex_and_name_form(spark):
    rows = [("\u00f3",), ("o\u0301",), (None,)]
    assert values(spark, rows, "v string", utf8_hex("v")) == ["c3b3", "6fcc81", None]
    rows = [("  Kabel\t USB  C ",)]
    assert values(spark, rows, "v string", name_form("v")) == ["kabel usb c"]
