"""Shared fixtures: a local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "securities", "positions", "accounts", "benchmark_results", "query_history",
    "query_attribution", "stage_files", "doc_pages", "registry", "assessments",
    "detection_queries", "detection_results", "bundle_feed", "warehouse_metering",
]


def data_root(sf: str = "0.01") -> str:
    """Folder of the tables at one scale factor, below ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], f"sf{sf}")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("kiln-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def root() -> str:
    return data_root("0.01")


@pytest.fixture(scope="session")
def duck(root):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    yield con
    con.close()


@pytest.fixture(scope="session")
def odd_root() -> str:
    """Small copy of the tables with NULLs, repeated rows and repeated keys."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="session")
def odd_duck(odd_root):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{odd_root}/{t}.parquet')")
    yield con
    con.close()


@pytest.fixture()
def tmp_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
