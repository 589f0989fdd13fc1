"""Locating tables and reading them with their declared schemas."""

from __future__ import annotations

from scrubline.sources.schemas import RAW_TABLES
from scrubline.sources.tables import read_table, table_path


def test_table_path_prefers_single_files_then_folders(tmp_path):
    (tmp_path / "customers.parquet").write_bytes(b"")
    (tmp_path / "shop_orders").mkdir()
    assert table_path(str(tmp_path), "customers") == f"{tmp_path}/customers.parquet"
    assert table_path(str(tmp_path) + "/", "shop_orders") == f"{tmp_path}/shop_orders"
    assert table_path("hdfs://nn/shop", "orders") == "hdfs://nn/shop/orders.parquet"
    assert table_path(str(tmp_path / "missing"), "products") == f"{tmp_path}/missing/products.parquet"


def test_tables_read_with_declared_schemas(spark, small_dir):
    for name, schema in RAW_TABLES.items():
        df = read_table(spark, small_dir, name, check=True)
        assert df.schema == schema
        assert df.count() > 0
