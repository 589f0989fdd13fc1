"""Shared fixtures: one local Spark session and the test-data folder.

``TEST_DATA_DIR`` must name the folder that holds the ``sf0.001``,
``sf0.01`` and ``sf0.1`` table folders.
"""

from __future__ import annotations

import os
import shutil
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

from scrubline.sources.schemas import OTHER_TABLES, RAW_TABLES

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def mid_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def _copy_tables(source: str, target) -> str:
    for name in (*RAW_TABLES, *OTHER_TABLES):
        shutil.copyfile(os.path.join(source, f"{name}.parquet"), target / f"{name}.parquet")
    return str(target)


@pytest.fixture(scope="session")
def odd_dir(data_root, tmp_path_factory) -> str:
    """A private copy of the odd-row tables (NULLs, repeated rows and keys)."""
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-row tables next to the scale folders")
    return _copy_tables(path, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def fresh_dir(small_dir, tmp_path_factory) -> str:
    """A private copy of the smallest tables, so jobs that keep state start from nothing."""
    return _copy_tables(small_dir, tmp_path_factory.mktemp("tables"))


@pytest.fixture
def own_dir(small_dir, tmp_path) -> str:
    """A copy of the smallest tables that one test may change."""
    folder = tmp_path / "tables"
    folder.mkdir()
    return _copy_tables(small_dir, folder)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("scrubline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="scrubline-test-"))
    yield session
    session.stop()
