"""All-or-nothing snapshots of several tables under one folder.

Each table is written with Spark's output committer into its own sub-folder;
a manifest table listing every table, its row count (counted from the
written files) and column count is written last, so a snapshot without a
manifest is incomplete and no reader takes it for a result. Every run writes
to a folder of its own and never touches input tables or earlier snapshots.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from scrubline.sources.storage import COMPRESSION, read_if_present

MANIFEST = "_manifest"

MANIFEST_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("row_count", LongType(), False),
        StructField("columns", IntegerType(), False),
    ]
)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame | None:
    """The manifest of a complete snapshot, or None."""
    return read_if_present(spark, f"{folder}/{MANIFEST}", MANIFEST_SCHEMA)


class SnapshotWriter:
    """Write tables one by one into a snapshot folder, then commit its manifest.

    ``add`` returns the table read back from the snapshot, so later steps of
    a pipeline can build on the durable copy instead of recomputing it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.rows: list[tuple[str, int, int]] = []

    def add(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as table ``name`` and return it read back from the snapshot."""
        path = f"{self.folder}/{name}"
        df.write.mode("overwrite").parquet(path, compression=COMPRESSION)
        back = self.spark.read.schema(df.schema).parquet(path)
        self.rows.append((name, back.count(), len(back.columns)))
        return back

    def commit(self) -> DataFrame:
        manifest = self.spark.createDataFrame(self.rows, MANIFEST_SCHEMA)
        manifest.coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/{MANIFEST}")
        return read_manifest(self.spark, self.folder)


def write_snapshot(spark: SparkSession, tables: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Write every table under ``folder`` and return the manifest read back.

    Row counts in the manifest are counted from the written files, so they
    describe exactly what a reader of the snapshot will see. ``folder`` must
    be new.
    """
    writer = SnapshotWriter(spark, folder)
    for name, df in tables.items():
        writer.add(name, df)
    return writer.commit()


def read_snapshot_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a complete snapshot."""
    if read_manifest(spark, folder) is None:
        raise FileNotFoundError(f"no complete snapshot at {folder}")
    return spark.read.parquet(f"{folder}/{name}")


def snapshot_summary(manifest: DataFrame) -> DataFrame:
    """Manifest columns in a stable order."""
    return manifest.select("table_name", F.col("row_count").cast("bigint"), F.col("columns").cast("int"))
