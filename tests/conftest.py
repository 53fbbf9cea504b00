"""Shared fixtures: one local Spark session, the input tables and a DuckDB view of them."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("server_logs", "movie_catalog", "log_deliveries")


def tables_dir(scale: str = "0.001") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], f"sf{scale}")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="playback-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("playback-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables() -> str:
    return tables_dir("0.001")


@pytest.fixture(scope="session")
def duck(small_tables):
    con = duckdb.connect()
    for name in TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{small_tables}/{name}.parquet'")
    return con


@pytest.fixture
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="playback-test-")
