"""What the corpus operators share: intermediate tables, and their own code on the executors."""

from __future__ import annotations

import functools
import pathlib
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

from scrubline.sources.storage import work_root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path under the shared checkpoint folder, used by no other run."""
    return f"{work_root(spark)}/scrubline/corpus/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a Parquet table in the shared folder and read back.

    This cuts the lineage: a lost executor costs no recomputation of what
    came before, and several readers share one computation.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def ship_code(spark: SparkSession) -> None:
    """Let Python workers on every machine import this package as the calling program does."""
    _ship(spark.sparkContext.applicationId)


@functools.lru_cache(maxsize=None)
def _ship(application: str) -> None:
    package = pathlib.Path(__file__).resolve().parent.parent
    archive = pathlib.Path(tempfile.mkdtemp(prefix="scrubline-code-")) / "scrubline_code.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for path in sorted(package.rglob("*.py")):
            out.write(path, path.relative_to(package.parent).as_posix())
    SparkSession.active().sparkContext.addPyFile(str(archive))
