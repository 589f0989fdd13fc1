"""Reading the raw store tables.

Tables are read with their declared schema, never an inferred one, so the
scan projects and pushes filters from the first plan. ``validate`` compares
a file's footer schema with the declaration and fails loudly on drift.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scrubline.sources.schemas import RAW_TABLES


class SchemaMismatch(ValueError):
    """A table lacks a declared column or holds it in another type."""


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir``: ``name.parquet``, else a folder ``name``.

    Local folders are looked at; on other file systems the ``name.parquet``
    layout is assumed.
    """
    base = base_dir.rstrip("/")
    candidate = f"{base}/{name}.parquet"
    local = base[len("file:"):] if base.startswith("file:") else base
    if "://" in base.replace("file://", "") or not os.path.isdir(local):
        return candidate
    return candidate if os.path.exists(f"{local}/{name}.parquet") else f"{base}/{name}"


def validate(spark: SparkSession, name: str, path: str, schema: StructType) -> None:
    """Fail when the stored table lacks a declared column or types it differently."""
    # Every file counts: merging fails on columns that files type differently.
    found = {f.name: f.dataType for f in spark.read.option("mergeSchema", True).parquet(path).schema.fields}
    for field in schema.fields:
        if field.name not in found:
            raise SchemaMismatch(f"table {name}: column {field.name} is missing")
        if found[field.name] != field.dataType:
            raise SchemaMismatch(
                f"table {name}: column {field.name} has type "
                f"{found[field.name].simpleString()}, expected {field.dataType.simpleString()}"
            )


def read_table(
    spark: SparkSession, base_dir: str, name: str, schema: StructType | None = None, check: bool = False
) -> DataFrame:
    """Read one raw table with its declared schema (extra stored columns are ignored)."""
    schema = schema or RAW_TABLES[name]
    path = table_path(base_dir, name)
    if check:
        validate(spark, name, path, schema)
    return scan_table(spark, path, schema)


def scan_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a whole parquet table at ``path`` with a declared schema."""
    return spark.read.schema(schema).parquet(path)


def files_mark(rows: DataFrame) -> str:
    """A mark of rows read from files that changes when their files do.

    Only what filters need is read. Marks add up: files that come later leave
    the mark of earlier rows as it is.
    """
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    rows, total = rows.select(file.cast("decimal(38,0)").alias("file")).agg(F.count("file"), F.sum("file")).first()
    return f"{rows}:{total or 0}"


class Tables:
    """Lazy accessor for the raw tables under one folder: ``Tables(spark, d).customers``."""

    def __init__(self, spark: SparkSession, base_dir: str, check: bool = False):
        self.spark = spark
        self.base_dir = base_dir
        self.check = check

    def __getattr__(self, name: str) -> DataFrame:
        if name not in RAW_TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name, check=self.check)

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)
