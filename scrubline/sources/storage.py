"""Durable locations for checkpoints, snapshots and streaming sinks.

All intermediate and output folders live under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``). Only a local-mode session with
no such setting gets a fresh temporary folder of its own; a cluster session
without it is refused, because executor-local folders do not survive the
loss of an executor.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def work_root(spark: SparkSession) -> str:
    """Shared folder for this library's durable files, stable across driver restarts.

    Spark keeps RDD checkpoints in a per-context sub-folder of the folder the
    cluster names; job state must survive a new context, so it lives in the
    named folder itself.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="scrubline-")
    sc.setCheckpointDir(root)
    return root


#: Codec of the tables that jobs write: about a third smaller than Spark's default.
COMPRESSION = "zstd"

#: Raise this when the layout of a job's kept state changes, so that older state is left alone.
STATE_VERSION = 3


def job_folder(spark: SparkSession, job: str, *inputs: object) -> str:
    """Stable folder for one job over given inputs; streams resume from what they left there."""
    digest = hashlib.sha1("|".join(map(str, (STATE_VERSION, *inputs))).encode()).hexdigest()[:16]
    return f"{work_root(spark)}/scrubline/{job}/{digest}"


def read_if_present(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """Parquet table at ``path``, or None when no table was written there."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        df = reader.parquet(path)
        df.limit(0).collect()
        return df
    except AnalysisException:
        return None


def new_version(path: str) -> str:
    """A folder under ``path`` that no other run writes to."""
    return f"{path}/{uuid.uuid4().hex}"


def publish_version(spark: SparkSession, path: str, version: str) -> None:
    """Make ``version`` the one that :func:`latest_version` finds under ``path``."""
    row = spark.range(1, numPartitions=1).select(F.lit(version).alias("version"), F.lit(time.time_ns()).alias("written_at"))
    row.write.mode("append").parquet(f"{path}/_versions")


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The folder published last under ``path``, or None."""
    versions = read_if_present(spark, f"{path}/_versions")
    return None if versions is None else versions.selectExpr("max_by(version, written_at)").first()[0]


def work_copy(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder under ``path`` and read it back: a step of a job that nobody looks up later."""
    version = new_version(path)
    df.write.parquet(version, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(version)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new version under ``path`` and read it back, cutting its lineage.

    Earlier versions stay as they are, so readers and a stopped rerun always
    have a whole table; :func:`latest_version` names the newest complete one.
    """
    version = new_version(path)
    df.write.parquet(version, compression=COMPRESSION)
    publish_version(df.sparkSession, path, version)
    return df.sparkSession.read.schema(df.schema).parquet(version)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Parquet table at ``path``, or an empty one when nothing was written yet."""
    df = read_if_present(spark, path, schema)
    if df is not None:
        return df
    # A filter that is never true lets the optimiser drop all joins with the empty table.
    return spark.range(1).where(F.lit(False)).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
