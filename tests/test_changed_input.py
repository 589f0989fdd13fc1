"""Results follow the tables as they are, and hold for keys, prices and chains at the edge of a rule."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from scrubline.operators.dedupe import group_min_losers
from scrubline.operators.integrity import alias_map, has_parent, insert_if_absent, remap_foreign_key, splittable
from scrubline.operators.quantiles import exact_group_quantiles, iqr_outliers
from scrubline.plans import customers, learning, order_items, pipeline
from scrubline.sources.schemas import CUSTOMERS
from scrubline.sources.storage import latest_version, materialize


def test_halving_the_lines_changes_every_stored_result(spark, small_dir, own_dir):
    lines = f"{own_dir}/order_items.parquet"

    def results():
        returns = order_items.append_returns(spark, own_dir).count()
        snapshot = {r["table_name"]: r["row_count"] for r in pipeline.write_clean_snapshot(spark, own_dir).collect()}
        return returns, snapshot["order_items"]

    before = results()
    duckdb.sql(f"COPY (SELECT * FROM '{small_dir}/order_items.parquet' WHERE order_item_id % 2 = 0) TO '{lines}' (FORMAT parquet)")
    after = results()
    assert all(b < a for a, b in zip(before, after, strict=True))


def test_every_write_is_a_new_version(spark, tmp_path):
    path = str(tmp_path / "table")
    first = materialize(spark.range(3), path)
    second = materialize(spark.range(5), path)
    assert (first.count(), second.count()) == (3, 5)
    assert spark.read.parquet(latest_version(spark, path)).count() == 5


def test_a_price_on_the_fence_is_no_outlier(spark):
    prices = ["78.27", "78.27", "159.45", "159.45", "281.22"]
    df = spark.createDataFrame([(i, "g", Decimal(p)) for i, p in enumerate(prices)], "id long, g string, v decimal(12,2)")
    quartiles = exact_group_quantiles(df, "g", "v", [0.25, 0.75], ["q1", "q3"], "decimal(20,6)")
    assert iqr_outliers(df, "g", "v", quartiles).count() == 0
    higher = df.withColumn("v", F.when(F.col("id") == 4, F.lit("281.23")).otherwise(F.col("v")).cast("decimal(12,2)"))
    assert [r["id"] for r in iqr_outliers(higher, "g", "v", quartiles).collect()] == [4]


def test_alias_chain_ends_at_the_held_address_nearest_to_the_original(spark, tmp_path):
    # Made-up customers: id 1 holds the unmarked address itself, id 4 holds it beside others.
    rows = [(1, "x@h.pl"), (1, "x_dup_dup@h.pl"), (2, "x_dup@h.pl"), (3, "y_dup_dup@h.pl"), (4, "z@h.pl"), (4, "z_dup@h.pl"), (5, "z@h.pl"), (6, "y_dup@h.pl")]
    full = [tuple({"customer_id": i, "email": e}.get(f.name) for f in CUSTOMERS.fields) for i, e in rows]
    spark.createDataFrame(full, CUSTOMERS).write.parquet(str(tmp_path / "customers.parquet"))
    found = {tuple(r) for r in customers.resolve_alias_chains(spark, str(tmp_path)).collect()}
    assert found == {(2, 1, 1), (3, 6, 1), (4, 5, 1)}


def test_alias_map_takes_the_smallest_other_holder(spark):
    rows = [(1, "x@h"), (2, "x@h"), (3, "x@h"), (1, "x_dup@h"), (9, "x_dup@h"), (5, "y_dup@h"), (5, "y@h")]
    found = {tuple(r) for r in alias_map(spark.createDataFrame(rows, "id long, e string"), "id", "e").collect()}
    assert found == {(1, 2), (9, 1)}


def test_lowest_of_any_group_stays(spark):
    rows = [(1, 7, "a"), (2, 7, "a"), (2, 8, "b"), (3, 8, "b"), (4, 7, "a")]
    lost = {tuple(r) for r in group_min_losers(spark.createDataFrame(rows, "o long, c long, d string"), "o", ["c", "d"]).collect()}
    assert lost == {(3, 2), (4, 1)}


def test_inserted_rows_take_defaults(spark):
    df = spark.createDataFrame([(1, "a", dt.date(2020, 1, 1))], "id int, name string, day date")
    out = insert_if_absent(df, spark.createDataFrame([(1,), (2,)], "id int"), "id", {"name": "none"})
    assert sorted(map(tuple, out.collect())) == [(1, "a", dt.date(2020, 1, 1)), (2, "none", None)]


@pytest.mark.parametrize("join", ["has_parent", "remap"])
def test_a_hot_key_is_split(spark, join):
    """The final plan splits a key that holds a third of the rows."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        key = F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id")).alias("k")
        child = spark.range(0, 300_000, 1, 16).select("id", key, F.sha2(F.col("id").cast("string"), 256).alias("text"))
        parent = spark.range(50_000).select(F.col("id").alias("k"))
        if join == "has_parent":
            out = has_parent(child, "k", parent, "k", "known")
        else:
            mapped = parent.groupBy(*splittable("k")).agg((F.max("k") + 1).alias("new_id")).withColumnRenamed("k", "old_id")
            out = remap_foreign_key(child, "k", mapped)
        out.collect()
        assert "skew=true" in out._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_every_pair_of_a_block_is_compared(spark):
    birth = dt.date(1980, 5, 1)
    rows = [(i, first, "nowak", mail, "600100200", "lublin", "20001", birth, None) for i, first, mail in [(1, "adam", "a@h"), (2, "ewa", "e@h"), (3, "ewa", "e@h")]]
    keys = spark.createDataFrame(
        rows, "customer_id long, first string, last string, email_key string, phone_key string, city_key string, postal_key string, birth_date date, registered date"
    )
    assert {tuple(r) for r in learning.candidate_pairs(keys).collect()} == {(1, 2), (1, 3), (2, 3)}


def test_every_product_has_a_price_score_however_many_brands(spark, small_dir, own_dir):
    duckdb.sql(
        f"""COPY (SELECT p.* REPLACE (p.product_id + 1000000 * r AS product_id, 'brand ' || p.product_id || '-' || r AS brand)
        FROM '{small_dir}/products.parquet' p, range(50) t(r)) TO '{own_dir}/products.parquet' (FORMAT parquet)"""
    )
    found = learning.price_anomaly_scores(spark, own_dir)
    assert found.count() == spark.read.parquet(f"{own_dir}/products.parquet").count() >= 6000
    assert found.where("unit_price <= 0 and not is_anomaly").count() == 0
    assert found.where("unit_price is null and anomaly_score is not null").count() == 0


def test_without_a_known_category_nothing_is_predicted(spark, small_dir, own_dir):
    stored = f"{own_dir}/products.parquet"
    duckdb.sql(f"COPY (SELECT * REPLACE ('Zabawki' AS category) FROM '{small_dir}/products.parquet') TO '{stored}' (FORMAT parquet)")
    found = learning.category_from_name(spark, own_dir)
    assert found.dtypes == [("product_id", "bigint"), ("predicted_category", "string"), ("confidence", "double")]
    assert found.count() == 0
