"""Job-level laws, acceptance checks of estimated and learned results, and plan shape."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

import oracle
from scrubline.plans import checks, customers, inventory, learning, order_items, orders, pipeline, products, profiling
from scrubline.sources.snapshot import SnapshotWriter
from scrubline.sources.storage import job_folder, latest_version
from scrubline.sources.tables import SchemaMismatch, Tables


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_reconciliation_accounts_for_every_line(spark, small_dir):
    r = order_items.order_line_reconciliation(spark, small_dir).first()
    assert r["lines_in"] == r["kept"] + r["returned"] + r["cascade_removed"]
    distinct_lines = Tables(spark, small_dir).order_items.select("order_item_id").distinct().count()
    assert r["lines_in"] == distinct_lines
    assert r["returned"] > 0 and r["cascade_removed"] > 0


def test_column_repairs_are_idempotent_and_keep_rows(spark, small_dir):
    raw = Tables(spark, small_dir).customers
    once = customers.with_marked_postal_codes(customers.with_standard_phones(customers.with_normal_emails(raw)))
    twice = customers.with_marked_postal_codes(customers.with_standard_phones(customers.with_normal_emails(once)))
    assert once.count() == raw.count()
    assert rows(once) == rows(twice)
    inv = inventory.clean_inventory_table(Tables(spark, small_dir).inventory)
    assert rows(inv) == rows(inventory.clean_inventory_table(inv))


def test_city_lookup_is_idempotent(spark, small_dir):
    t = Tables(spark, small_dir)
    d = customers.build_city_dictionary(t.city_variants)
    once = customers.with_standard_cities(t.customers, d)
    assert rows(once) == rows(customers.with_standard_cities(once, d))


def test_quality_report_shows_repaired_rules_at_zero(spark, fresh_dir):
    report = {r["rule"]: (r["before"], r["after"]) for r in pipeline.quality_report(spark, fresh_dir).collect()}
    assert set(report) == set(checks.RULE_ORDER)
    for rule in ("email_not_normal", "repeated_emails", "order_date_not_iso", "orphan_lines", "negative_stock", "padded_location"):
        assert report[rule][1] == 0, rule
    for rule in ("email_not_normal", "orphan_lines", "negative_stock"):
        assert report[rule][0] > 0, rule
    # Only repaired shapes of phone and postal code remain, and the postal marker fails as before.
    assert report["postal_bad_format"][1] > 0


def test_clean_all_snapshot_is_complete_and_rerunnable(spark, fresh_dir):
    first = rows(pipeline.clean_all_tables(spark, fresh_dir))
    second = rows(pipeline.clean_all_tables(spark, fresh_dir))
    assert first == second
    names = {r[0] for r in first}
    assert {"customers", "orders", "order_items", "products", "inventory", "returns", "city_dictionary", "customers_without_orders"} <= names
    snapshot = latest_version(spark, f"{job_folder(spark, 'clean_all_tables', fresh_dir, pipeline.retail.AS_OF)}/snapshot")
    lines, prods = spark.read.parquet(f"{snapshot}/order_items"), spark.read.parquet(f"{snapshot}/products")
    assert lines.join(prods, "product_id", "left_anti").count() == 0
    idle = spark.table("customers_without_orders").join(spark.read.parquet(f"{snapshot}/orders"), "customer_id", "left_semi")
    assert idle.count() == 0


def test_write_clean_snapshot_counts_match_jobs(spark, fresh_dir):
    manifest = {r["table_name"]: r["row_count"] for r in pipeline.write_clean_snapshot(spark, fresh_dir).collect()}
    assert manifest["returns"] == order_items.extract_returns(spark, fresh_dir).count()
    assert manifest["inventory"] == inventory.clean_inventory(spark, fresh_dir).count()
    assert manifest["products"] == products.clean_products(spark, fresh_dir).count()
    assert manifest["orders"] == orders.clean_orders(spark, fresh_dir).count()
    assert manifest["order_items"] == order_items.clean_order_items(spark, fresh_dir).count()


def test_clean_customers_leaves_no_repeated_email(spark, fresh_dir):
    clean = customers.clean_customers(spark, fresh_dir)
    repeated = clean.where(F.col("email").isNotNull()).groupBy("email").count().where("count > 1").count()
    assert repeated == 0
    assert clean.where(F.col("email") != F.lower(F.trim("email"))).count() == 0


def test_load_fails_on_a_drifted_column(spark, fresh_dir, tmp_path):
    for name in ("customers", "shop_orders", "order_items", "products", "inventory", "prior_returns", "city_variants"):
        df = Tables(spark, fresh_dir).get(name)
        if name == "inventory":
            df = df.withColumn("stock_quantity", F.col("stock_quantity").cast("string"))
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    with pytest.raises(SchemaMismatch, match="inventory.*stock_quantity"):
        profiling.load_raw_tables(spark, str(tmp_path))


def test_sampled_rates_within_stated_error(spark, mid_dir):
    exact = {r["rule"]: r["violations"] for r in profiling.rule_violation_counts(spark, mid_dir).collect()}
    t = Tables(spark, mid_dir)
    sizes = {name: t.get(name).count() for name in ("customers", "shop_orders", "order_items", "products", "inventory")}
    for r in profiling.sampled_violation_rates(spark, mid_dir).collect():
        n = sizes[checks.RULE_TABLE[r["rule"]]]
        m = r["sampled_rows"]
        assert abs(m - 0.01 * n) <= 4 * math.sqrt(n * 0.01)
        rate = exact[r["rule"]] / n
        assert abs(r["estimated_rate"] - rate) <= 4 * math.sqrt(rate * (1 - rate) / m) + 1 / m


def test_distinct_estimates_within_five_percent(spark, mid_dir):
    t = Tables(spark, mid_dir)
    est = {(r["table_name"], r["column_name"]): r["distinct_estimate"] for r in profiling.approx_distinct_per_column(spark, mid_dir).collect()}
    for name in ("customers", "order_items"):
        df = t.get(name)
        exact = df.agg(*[F.count_distinct(c).alias(c) for c in df.columns]).first().asDict()
        for c, n in exact.items():
            assert abs(est[(name, c)] - n) <= 0.05 * n, (name, c)


def test_top_products_are_exact(spark, mid_dir):
    top = profiling.approx_top_products(spark, mid_dir).collect()
    counts = Tables(spark, mid_dir).order_items.where("product_id is not null").groupBy("product_id").count()
    truth = {r["product_id"]: r["count"] for r in counts.collect()}
    assert [r["rank"] for r in top] == list(range(1, 21))
    assert all(truth[r["product_id"]] == r["line_estimate"] for r in top)
    twentieth = sorted(truth.values(), reverse=True)[19]
    assert {p for p, c in truth.items() if c > 1.02 * twentieth} <= {r["product_id"] for r in top}


def test_category_model_held_out_accuracy(spark, mid_dir):
    assert learning.held_out_accuracy(Tables(spark, mid_dir).products) >= 0.9


def test_category_predictions_cover_unlabelled_rows(spark, small_dir):
    out = learning.category_from_name(spark, small_dir).collect()
    assert out and all(r["predicted_category"] in pipeline.retail.CANONICAL_CATEGORIES for r in out)
    assert all(0.0 <= r["confidence"] <= 1.0 for r in out)


def test_near_duplicate_names_against_brute_force(spark, mid_dir):
    import itertools

    prods = Tables(spark, mid_dir).products.select("product_id", "product_name").collect()
    forms: dict = {}
    for pid, name in prods:
        if pid is None or name is None:
            continue
        form = " ".join(name.lower().split())
        if form:
            forms.setdefault(pid, set()).add(form)

    def sh(t):
        return {t[i : i + 3] for i in range(len(t) - 2)} if len(t) >= 3 else {t}

    expect = set()
    for a, b in itertools.combinations(sorted(forms), 2):
        best = max(len(sh(x) & sh(y)) / len(sh(x) | sh(y)) for x in forms[a] for y in forms[b])
        if best >= 0.8:
            expect.add((a, b))
    got = {(r["product_id_a"], r["product_id_b"]): r["similarity"] for r in products.near_duplicate_product_names(spark, mid_dir).collect()}
    assert all(s >= 0.8 for s in got.values())
    assert set(got) <= expect
    assert len(set(got) & expect) >= 0.95 * len(expect)


def test_identity_clusters_are_closed(spark, small_dir):
    out = customers.customer_identity_clusters(spark, small_dir)
    sizes = out.groupBy("cluster_id").agg(F.count("*").alias("n"), F.max("cluster_size").alias("s"), F.min("customer_id").alias("low"))
    assert sizes.where("n != s or low != cluster_id").count() == 0
    assert out.count() == Tables(spark, small_dir).customers.select("customer_id").distinct().count()


def test_plans_stay_on_the_jvm_without_cartesian_products(spark, small_dir):
    jobs = [
        customers.customer_survivor_map,
        customers.fuzzy_city_suggestions,
        orders.dedupe_orders_cascade,
        order_items.orphan_order_lines,
        products.category_price_outliers,
        products.near_duplicate_product_names,
        profiling.referential_integrity_report,
        profiling.rule_violation_counts,
    ]
    for job in jobs:
        job(spark, small_dir).createOrReplaceTempView("plan_under_test")
        plan = spark.sql("EXPLAIN FORMATTED SELECT * FROM plan_under_test").first()[0]
        for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert node not in plan, (job.__name__, node)


def test_price_anomalies_flag_tenfold_prices(spark, mid_dir):
    out = learning.price_anomaly_scores(spark, mid_dir)
    tenfold = out.where(F.col("list_to_paid_ratio") > 5)
    assert tenfold.count() > 0
    assert tenfold.where(~F.col("is_anomaly")).count() == 0


def test_duplicate_matcher_scores_pairs(spark, mid_dir):
    out = learning.duplicate_customer_matcher(spark, mid_dir)
    assert out.where("customer_id_a >= customer_id_b").count() == 0
    same = out.where("same_email").agg(F.avg("match_probability")).first()[0]
    other = out.where("not same_email").agg(F.avg("match_probability")).first()[0]
    assert same > other


def test_export_matches_extract(spark, fresh_dir):
    con = oracle.duck(fresh_dir)
    assert oracle.diff(order_items.export_returns_csv(spark, fresh_dir), con, order_items.EXTRACT_RETURNS_SQL) is None


def _levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_fuzzy_city_suggestions_match_brute_force(spark, mid_dir):
    t = Tables(spark, mid_dir)
    variants = sorted((r["entry_no"], r["variant"], r["canonical"]) for r in t.city_variants.collect())
    first: dict = {}
    for _, v, c in variants:
        first.setdefault(v, c)
    canon = sorted({c for _, _, c in variants})
    rows: dict = {}
    for (city,) in t.customers.select("city").collect():
        if city is not None:
            rows[city] = rows.get(city, 0) + 1
    expect = {}
    for city, n in rows.items():
        if city.lower() in first or city in canon:
            continue
        form = city.strip(" ").lower()
        scored = sorted((_levenshtein(form, c.lower()), c) for c in canon)
        if scored and scored[0][0] <= 1:
            expect[city] = (scored[0][1], scored[0][0], n)
    got = {r["city"]: (r["suggestion"], r["distance"], r["rows"]) for r in customers.fuzzy_city_suggestions(spark, mid_dir).collect()}
    assert got == expect


def test_identity_clusters_match_union_find(spark, small_dir):
    import re

    rows = Tables(spark, small_dir).customers.select("customer_id", "email", "phone").collect()
    parent: dict = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner: dict = {}
    for cid, email, phone in rows:
        if cid is None:
            continue
        parent.setdefault(cid, cid)
        keys = []
        if email is not None:
            e = re.sub(r"(_dup)+@", "@", email.strip(" ").lower())
            if e:
                keys.append("e:" + e)
        if phone is not None:
            d = re.sub(r"[^0-9]", "", phone)
            if len(d) >= 9:
                keys.append("p:" + d[-9:])
        for k in keys:
            if k in owner:
                a, b = find(owner[k]), find(cid)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[k] = cid
    members: dict = {}
    for cid in parent:
        members.setdefault(find(cid), []).append(cid)
    expect = {cid: (min(members[find(cid)]), len(members[find(cid)])) for cid in parent}
    got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"]) for r in customers.customer_identity_clusters(spark, small_dir).collect()}
    assert got == expect


def test_sketched_quartiles_within_rank_error(spark, mid_dir):
    p = Tables(spark, mid_dir).products
    values: dict = {}
    for r in p.select(pipeline.retail.canonical_category("category").alias("c"), "unit_price").collect():
        if r["unit_price"] is not None:
            values.setdefault(r["c"], []).append(float(r["unit_price"]))
    for r in products.approx_category_price_quartiles(spark, mid_dir).collect():
        vals = sorted(values[r["category"]])
        n = len(vals)
        assert r["n"] == n
        for q, p_ in ((r["q1"], 0.25), (r["q3"], 0.75)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert any(abs(k - p_ * n) <= 0.01 * n + 1 for k in ranks)


def test_load_counts_match_the_files(spark, mid_dir):
    import pyarrow.parquet as pq

    got = {r["table_name"]: (r["row_count"], r["null_key_rows"]) for r in profiling.load_raw_tables(spark, mid_dir).collect()}
    for name, (n, nulls) in got.items():
        table = pq.read_table(f"{mid_dir}/{name}.parquet")
        assert n == table.num_rows
        assert nulls == table.column(0).null_count


def test_merged_customers_are_worked_out_once(spark, small_dir, tmp_path):
    t = Tables(spark, small_dir)
    kept, moved, _ = customers.clean_customer_tables(t.customers, t.shop_orders, t.city_variants, str(tmp_path))
    # Both tables build on the written copy, so neither ranks the customers again.
    assert not any("Window" in df._jdf.queryExecution().optimizedPlan().toString() for df in (kept, moved))


def test_cleaning_stores_lines_once_and_without_those_of_removed_orders(spark, small_dir, tmp_path):
    pipeline.clean_all(spark, small_dir, SnapshotWriter(spark, str(tmp_path / "snapshot")), str(tmp_path / "work"))
    removed, lines = (spark.read.parquet(latest_version(spark, f"{tmp_path}/work/{name}")) for name in ("removed_order_ids", "latest_lines"))
    assert not removed.isEmpty() and not lines.isEmpty()
    assert lines.join(removed, "order_id", "left_semi").isEmpty()
    assert not (tmp_path / "work" / "orders_remapped").exists()
