"""Streams fed file by file and resumed from their checkpoints.

Each table is split into several parquet files in a folder; the jobs read
one file per micro-batch, stop, get a further file, and resume. The final
results must equal the batch results over the whole table: nothing lost and
nothing repeated across the restart.
"""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

import oracle
from scrubline.streaming import jobs as streams

STATIC = ("customers", "products", "inventory", "prior_returns", "city_variants", "order_bills")


def _split(source_dir: str, target, name: str, parts: int, descending: bool) -> list:
    table = pq.read_table(os.path.join(source_dir, f"{name}.parquet"))
    order = pc.sort_indices(table, sort_keys=[("ingested_at", "descending" if descending else "ascending")])
    table = table.take(order)
    folder = target / name
    folder.mkdir()
    step = -(-table.num_rows // parts)
    chunks = [table.slice(i * step, step) for i in range(parts)]
    return [(folder / f"part-{i:03d}.parquet", chunk) for i, chunk in enumerate(chunks)]


@pytest.fixture()
def arriving(small_dir, tmp_path):
    """A table folder where shop_orders and order_items arrive in three files."""
    for name in STATIC:
        (tmp_path / f"{name}.parquet").write_bytes(open(os.path.join(small_dir, f"{name}.parquet"), "rb").read())
    pending = []
    for name, descending in (("shop_orders", True), ("order_items", False)):
        files = _split(small_dir, tmp_path, name, 3, descending)
        for path, chunk in files[:2]:
            pq.write_table(chunk, path)
        pending.append(files[2])
    return tmp_path, pending


def _deliver(pending) -> None:
    for path, chunk in pending:
        pq.write_table(chunk, path)


@pytest.mark.parametrize(
    "job,sql",
    [
        (streams.stream_order_upsert, "LATEST"),
        (streams.stream_line_dedup, streams.STREAM_LINE_DEDUP_SQL),
        (streams.stream_returns_capture, streams.STREAM_RETURNS_CAPTURE_SQL),
        (streams.stream_order_validation, streams.STREAM_ORDER_VALIDATION_SQL),
        (streams.stream_daily_order_quality, streams.STREAM_DAILY_ORDER_QUALITY_SQL),
        (streams.stream_orphan_line_watch, streams.STREAM_ORPHAN_LINE_WATCH_SQL),
        (streams.stream_late_line_alerts, streams.STREAM_LATE_LINE_ALERTS_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_stream_resumes_without_loss_or_repeats(spark, small_dir, arriving, job, sql):
    from scrubline.plans.orders import LATEST_ORDER_VERSIONS_SQL

    sql = LATEST_ORDER_VERSIONS_SQL if sql == "LATEST" else sql
    base, pending = arriving
    first = job(spark, str(base), files_per_batch=1).count()
    _deliver(pending)
    result = job(spark, str(base), files_per_batch=1)
    assert oracle.diff(result, oracle.duck(small_dir), sql) is None
    assert result.count() >= first or job is streams.stream_order_upsert
    # A further call with nothing new changes nothing.
    again = job(spark, str(base), files_per_batch=1)
    assert oracle.diff(again, oracle.duck(small_dir), sql) is None


def test_keyed_log_compaction_keeps_the_reduction(spark, small_dir, tmp_path):
    from scrubline.operators.dedupe import latest_versions
    from scrubline.sources.schemas import SHOP_ORDERS
    from scrubline.sources.tables import read_table

    orders = read_table(spark, small_dir, "shop_orders")
    batches = orders.randomSplit([1.0] * 5, seed=3)
    log = streams.KeyedLog(str(tmp_path / "current"), SHOP_ORDERS, lambda df: latest_versions(df, "order_id"), compact_every=2)
    for epoch, batch in enumerate(batches):
        log.append(batch, epoch)
    log.append(batches[3], 3)  # a replayed epoch rewrites the same rows
    expect = sorted(map(tuple, latest_versions(orders, "order_id").collect()), key=str)
    assert sorted(map(tuple, log.read(spark).collect()), key=str) == expect
    assert (tmp_path / "current" / "base" / "epoch=3").is_dir()
    partial = latest_versions(batches[0].unionByName(batches[1]).unionByName(batches[2]), "order_id")
    assert sorted(map(tuple, log.read(spark, upto=2).collect()), key=str) == sorted(map(tuple, partial.collect()), key=str)


def test_partitioned_keyed_log_reads_back_by_block(spark, tmp_path):
    from pyspark.sql import functions as F
    from pyspark.sql.types import LongType, StructField, StructType

    schema = StructType([StructField("order_item_id", LongType()), StructField("id_block", LongType())])
    log = streams.KeyedLog(str(tmp_path / "seen"), schema, lambda df: df.distinct(), compact_every=2, partition_by="id_block")
    ids = [[1, 2, 1_000_001], [2, 3], [2_000_005, 1], [4]]
    for epoch, batch in enumerate(ids):
        rows = [(i, i // 1_000_000) for i in batch]
        log.append(spark.createDataFrame(rows, schema), epoch)
    everything = sorted(r[0] for r in log.read(spark).collect())
    assert everything == [1, 2, 3, 4, 1_000_001, 2_000_005]
    block0 = sorted(r[0] for r in log.versions(spark, 2).where(F.col("id_block").isin([0])).distinct().collect())
    assert block0 == [1, 2, 3]
    assert (tmp_path / "seen" / "base" / "epoch=1" / "id_block=1").is_dir()


def test_side_outputs_complete_the_input(spark, small_dir, arriving):
    base, pending = arriving
    _deliver(pending)
    valid = streams.stream_order_validation(spark, str(base), files_per_batch=1).count()
    quarantined = streams.quarantined_orders(spark, str(base))
    total = pq.read_table(os.path.join(small_dir, "shop_orders.parquet")).num_rows
    assert valid + quarantined.count() == total
    assert quarantined.where("reason is null").count() == 0
    daily = streams.stream_daily_order_quality(spark, str(base), files_per_batch=1)
    counted = daily.agg({"orders": "sum"}).first()[0]
    late = streams.late_orders(spark, str(base)).count()
    con = oracle.duck(small_dir)
    dated = con.execute(
        "SELECT count(*) FROM shop_orders WHERE regexp_matches(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') "
        "OR regexp_matches(order_date, '^[0-9]{2}[.][0-9]{2}[.][0-9]{4}$') OR regexp_matches(order_date, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')"
    ).fetchone()[0]
    assert counted + late <= dated and late > 0
