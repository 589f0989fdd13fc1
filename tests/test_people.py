"""Planted copies of customers are found by what is left of their details, and strangers stay apart."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from scrubline.operators.linkage import CLOSE, DIFFERENT, EQUAL, MISSING, agreement, match_weights, neighbours
from scrubline.plans.people import people
from scrubline.sources.tables import Tables


@pytest.mark.parametrize("folder", ["small_dir", "mid_dir"])
def test_planted_copies_are_merged(spark, request, tmp_path, folder):
    rows = Tables(spark, request.getfixturevalue(folder)).customers
    named = rows.where("trim(first_name) <> '' and trim(last_name) <> '' and trim(city) <> '' and birth_date is not null")
    plant = named.where("customer_id % 20 = 0").dropDuplicates(["customer_id"])
    # Made-up copies with an email and a phone of their own; every second one has a typing error in the last name.
    typo = F.concat(F.substring("last_name", 1, 2), F.lit("x"), F.expr("substring(last_name, 4)"))
    copies = plant.select(
        (F.col("customer_id") + 10_000_000).alias("customer_id"),
        "first_name",
        F.when(F.col("customer_id") % 40 == 0, typo).otherwise(F.col("last_name")).alias("last_name"),
        F.concat(F.lit("c"), F.md5(F.col("customer_id").cast("string")), F.lit("@copy.example")).alias("email"),
        (F.col("customer_id") + 123_000_000).cast("string").alias("phone"),
        *rows.columns[5:],
    )
    merged = people(rows.unionByName(copies), str(tmp_path))
    assert merged.count() == rows.select("customer_id").distinct().count() + copies.count()
    person = {r["customer_id"]: r["person_id"] for r in merged.collect()}
    ids = [r["customer_id"] for r in copies.collect()]
    assert sum(person[i] == person[i - 10_000_000] for i in ids) >= 0.9 * len(ids)

    facts = {}
    for r in rows.unionByName(copies).select("customer_id", F.lower(F.trim("first_name")).alias("f"), "birth_date").collect():
        facts.setdefault(r[0], set()).add((r[1], r[2]))
    members = {}
    for i, p in person.items():
        members.setdefault(p, []).append(i)

    def strangers(i):
        return any(f and g and b and c and f != g and b != c for j in members[person[i]] for f, b in facts[i] for g, c in facts[j])

    assert sum(map(strangers, ids)) <= 0.02 * len(ids)


def test_repeated_and_empty_rows(spark, small_dir, tmp_path):
    rows = Tables(spark, small_dir).customers
    once = {tuple(r) for r in people(rows.distinct(), f"{tmp_path}/once").collect()}
    assert {tuple(r) for r in people(rows.unionByName(rows.limit(100)), f"{tmp_path}/twice").collect()} == once
    assert people(rows.limit(0), f"{tmp_path}/none").count() == 0


def test_neighbours_and_levels(spark):
    rows = spark.createDataFrame([(i, f"{i:03}") for i in range(50)] + [(99, None)], "record long, name string")
    found = {tuple(r) for r in neighbours(rows, [F.col("name")], 3).collect()}
    assert found == {(i, j) for i in range(50) for j in range(i + 1, min(i + 4, 50))}
    pairs = spark.createDataFrame([("anna", "anna"), ("anna", "hanna"), ("anna", "ewa"), (None, "ewa")], "a string, b string")
    assert [r[0] for r in pairs.select(agreement(F.col("a"), F.col("b"), 1)).collect()] == [EQUAL, CLOSE, DIFFERENT, MISSING]


def test_weights_come_near_the_shares_that_made_the_pairs(spark):
    rng = np.random.default_rng(6)

    def drawn(n, equal):
        return [([EQUAL if x < e else DIFFERENT for x, e in zip(rng.random(4), equal, strict=True)],) for _ in range(n)]

    same, apart = [0.95, 0.9, 0.8, 0.7], [0.02, 0.05, 0.1, 0.2]
    candidates = spark.createDataFrame(drawn(2000, same) + drawn(8000, apart), "levels array<int>")
    weights, start = match_weights(candidates)
    assert np.allclose(weights[:, EQUAL], np.log(np.array(same) / apart), atol=0.35)
    assert abs(start - np.log(0.2 / 0.8)) < 0.2


def test_neighbours_across_blocks_with_their_agreement(spark):
    rows = [(n, f"name {n:02}", "x" if n % 3 else None) for n in range(40)]
    table = spark.createDataFrame(rows, "record long, name string, city string")
    found = [(r["a"], r["b"], *r["levels"]) for r in neighbours(table, [F.col("name")], 3, {"name": 1, "city": 0}, block=5).collect()]
    names, cities = ([r[i] for r in rows] for i in (1, 2))

    def level(a: int, b: int) -> int:
        return CLOSE if sum(x != y for x, y in zip(names[a], names[b], strict=True)) == 1 else DIFFERENT

    pairs = [(a, b) for a in range(40) for b in range(a + 1, min(a + 4, 40))]
    assert sorted(found) == [(a, b, level(a, b), EQUAL if cities[a] and cities[b] else MISSING) for a, b in pairs]
