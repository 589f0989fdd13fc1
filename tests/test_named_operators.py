"""The named, table-agnostic checks, profiles and repairs on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from scrubline.__main__ import main
from scrubline.jobs import JOBS
from scrubline.operators import integrity, profile, repair, row_checks
from scrubline.operators.dedupe import dedupe_keep_first, rank_duplicates

# Made-up customer rows for the tests, with the defects the checks look for.
PEOPLE = [
    (1, "Anna", " jan@ex.pl", "+48501234567", "00-950", "2024-01-02", dt.date(1990, 5, 1), True),
    (2, "J4n", "JAN@ex.pl", "501 234 567", "00950", "02.01.2024", dt.date(2010, 1, 1), True),
    (3, None, None, "unknown", None, "2023-13-40", None, None),
    (4, "  ", "x_dup@ex.pl", "", "do weryf", "1985-01-01", dt.date(1990, 1, 1), False),
    (5, "Zoë×", "x@ex.pl", "abc", "12-345 ", None, dt.date(1899, 12, 31), True),
]
SCHEMA = "id long, name string, email string, phone string, postal string, reg string, birth date, member boolean"


@pytest.fixture()
def people(spark):
    return spark.createDataFrame(PEOPLE, SCHEMA)


def ids(df):
    return sorted(r["id"] for r in df.select("id").collect())


def test_presence_and_padding_checks(people):
    assert ids(row_checks.audit_nulls(people, ["name", "email"])) == [3]
    assert ids(row_checks.audit_blank(people, ["name"])) == [4]
    assert ids(row_checks.audit_missing(people, "name")) == [3, 4]
    assert ids(row_checks.audit_untrimmed(people, ["email", "postal", "name"])) == [1, 4, 5]
    assert ids(row_checks.audit_contains(people, ["name"], "[0-9]")) == [2]
    assert ids(row_checks.audit_charset(people, ["name"])) == [2]


def test_shape_checks(people):
    assert ids(row_checks.audit_email_format(people, "email")) == [1]
    assert ids(row_checks.audit_not_normalized(people, "email")) == [1, 2]
    assert ids(row_checks.audit_phone_format(people, "phone")) == [2, 4, 5]
    assert ids(row_checks.audit_digit_count(people, "phone")) == [3, 4, 5]
    assert ids(row_checks.audit_postal_format(people, "postal")) == [2, 4, 5]
    assert ids(row_checks.audit_date_format(people, "reg")) == [2]
    assert ids(row_checks.audit_sentinel(people, "phone", "unknown")) == [3]
    assert ids(row_checks.audit_alias_marker(people, "email")) == [4]
    digits = {r["phone"]: r["digits"] for r in row_checks.extract_digits(people, "phone").collect()}
    assert digits["501 234 567"] == "501234567" and digits["abc"] == ""


def test_date_and_condition_checks(people):
    as_of = dt.date(2026, 8, 19)
    assert ids(row_checks.audit_date_bounds(people, "birth", lo=dt.date(1900, 1, 1))) == [5]
    assert ids(row_checks.audit_underage(people, "birth", as_of)) == [2]
    assert ids(row_checks.audit_required_if(people, "email", F.col("member"))) == []
    assert ids(row_checks.audit_date_order(people, "reg", "birth")) == [4]
    ages = {r["id"]: r["age_years"] for r in row_checks.age_in_years(people, "birth", as_of).collect()}
    assert ages == {1: 36, 2: 16, 4: 36, 5: 126}


def test_profiles(people):
    assert profile.count_missing(people, "name").first()["missing"] == 2
    assert profile.count_missing(people, "phone", trim=False).first()["missing"] == 1
    assert profile.count_violations(people, F.col("member")).first()["violations"] == 3
    assert profile.distinct_values(people, "member").count() == 3
    dup = {r["normal_form"]: r["count"] for r in profile.duplicate_normalized(people, "email").collect()}
    assert dup == {"jan@ex.pl": 2}
    assert [tuple(r) for r in profile.sorted_domain(people, "member").collect()] == [(False,), (True,), (None,)]
    top = profile.sorted_extremes(people, "birth", "id", desc=True, n=2).collect()
    assert [r["id"] for r in top] == [2, 1]
    assert profile.latest_date(people, "birth").first()["latest"] == dt.date(2010, 1, 1)
    assert profile.missing_by_group(people, "email", "member").collect()[0]["count"] == 1


def test_repairs(spark, people):
    out = repair.normalize_phone(repair.normalize_email(people), "phone")
    got = {r["id"]: (r["email"], r["phone"]) for r in out.collect()}
    assert got[1] == ("jan@ex.pl", "+48501234567") and got[2] == ("jan@ex.pl", "+48501234567")
    assert got[4] == ("x_dup@ex.pl", "unknown") and got[5][1] == "abc"
    marked = {r["id"]: r["postal"] for r in repair.mark_invalid(people, "postal", r"^[0-9]{2}-[0-9]{3}\z").collect()}
    assert marked == {1: "00-950", 2: "do weryf", 3: None, 4: "do weryf", 5: "do weryf"}
    flagged = repair.flag_rows(repair.flag_rows(people, "review", F.col("id") == 1), "review", F.col("id") == 2)
    assert sorted(r["id"] for r in flagged.where("review").collect()) == [1, 2]
    stock = spark.createDataFrame([(-2, " A "), (None, None), (3, "B")], "q int, w string")
    fixed = repair.trim_column(repair.clamp_min(stock, "q"), "w").collect()
    assert [tuple(r) for r in fixed] == [(0, "A"), (None, None), (3, "B")]
    dated = spark.createDataFrame([("02.01.2024",), ("x",)], "d string")
    assert [r[0] for r in repair.normalize_dates(dated, "d").collect()] == ["2024-01-02", "x"]
    casted = repair.cast_column(spark.createDataFrame([("2024-01-02",), ("nope",)], "d string"), "d", "date", on_error="null")
    assert [r[0] for r in casted.collect()] == [dt.date(2024, 1, 2), None]


def test_mapping_and_folding(spark):
    variants = spark.createDataFrame([(1, "torun", "Toruń"), (2, "torun", "Wrong"), (3, "łódź", "Łódź")], "entry_no int, variant string, canonical string")
    mapping = repair.build_mapping(variants)
    towns = spark.createDataFrame([("TORUN",), ("ŁÓDŹ",), ("torun ",), (None,)], "city string")
    plain = [r[0] for r in repair.map_values(towns, "city", mapping).collect()]
    assert plain == ["Toruń", "Łódź", "torun ", None]
    folded = [r[0] for r in repair.map_values_folded(towns, "city", mapping).collect()]
    assert folded == ["Toruń", "Łódź", "torun ", None]
    cats = spark.createDataFrame([(" BEAUTY",), ("toys",)], "c string")
    assert [r[0] for r in repair.canonicalize_categories(cats, "c", {"beauty": "Uroda"}).collect()] == ["Uroda", "toys"]


def test_ranking_and_aliases(spark, people):
    ranked = rank_duplicates(people, [F.lower(F.trim("email"))], [F.col("reg").asc_nulls_last(), F.col("id")])
    assert {r["id"]: r["rn"] for r in ranked.collect() if r["email"] and "jan" in r["email"].lower()} == {2: 1, 1: 2}
    assert dedupe_keep_first(people, [F.lower(F.trim("email"))], [F.col("id")]).count() == 4
    m = integrity.alias_map(people, "id", "email")
    assert [tuple(r) for r in m.collect()] == [(4, 5)]
    integrity.publish_view(people, "people_view")
    assert spark.sql("SELECT count(*) FROM people_view").first()[0] == 5


def test_command_line_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines()}
    assert listed == set(JOBS) and len(JOBS) == 108
    assert {"phone_audit", "clean_all_tables", "stream_line_dedup", "late_orders"} <= listed
    assert not listed & {"new_clean_snapshot", "unified_orders", "table_stream"}


def test_generic_multi_table_steps(spark):
    from scrubline.operators.dedupe import dedupe_cascade, merge_duplicates
    from scrubline.operators.integrity import childless_parents, orphan_rows
    from scrubline.operators.quantiles import group_quartiles
    from scrubline.operators.sequence import split_returns

    # Made-up parents (customers) and children (orders) for the test.
    parents = spark.createDataFrame([(1, "a", "2024-02"), (2, "a", "2024-01"), (3, None, "2024-01"), (4, None, "2023-01")], "id long, k string, reg string")
    children = spark.createDataFrame([(10, 1), (11, 3), (12, 9), (13, None)], "oid long, id long")
    kept, moved, id_map = merge_duplicates(parents, children, "id", F.col("k"), [F.col("reg").asc()])
    assert [tuple(r) for r in id_map.collect()] == [(1, 2, "a")]
    assert sorted(r["id"] for r in kept.collect()) == [2, 4]
    assert sorted(map(tuple, moved.collect()), key=str) == sorted([(10, 2), (11, 3), (12, 9), (13, None)], key=str)
    assert sorted(r["oid"] for r in orphan_rows(children, parents, "id").collect()) == [12, 13]
    assert sorted(r["id"] for r in childless_parents(parents, children, "id").collect()) == [2, 4]
    orders = spark.createDataFrame([(5, 1, "d"), (6, 1, "d"), (7, None, None), (8, None, None)], "oid long, c long, d string")
    lines = spark.createDataFrame([(100, 5), (101, 6), (102, 8), (103, None)], "lid long, oid long")
    o, l = dedupe_cascade(orders, lines, "oid", ["c", "d"])
    assert sorted(r["oid"] for r in o.collect()) == [5, 7] and sorted(r["lid"] for r in l.collect()) == [100, 103]
    items = spark.createDataFrame([(1, -2), (2, 0), (3, None), (4, -1)], "order_item_id long, quantity int")
    keep, ret = split_returns(items, dt.date(2026, 8, 19))
    assert sorted(r["order_item_id"] for r in keep.collect()) == [2, 3]
    assert [tuple(r) for r in ret.orderBy("return_id").collect()] == [(1, 1, 2, dt.date(2026, 8, 19)), (2, 4, 1, dt.date(2026, 8, 19))]
    q = group_quartiles(spark.createDataFrame([("x", 1.0), ("x", 2.0), ("x", 3.0), ("x", 10.0)], "g string, v double"), "v", "g").first()
    assert (q["q1"], q["q3"], q["n"]) == (1.75, 4.75, 4)
