"""Shared fixtures: one local Spark session, DuckDB views of the raw tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

RAW_TABLES = ["weather_readings", "precip_notices", "station_sheets",
              "station_locations"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="climstar-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("climstar-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Several station buckets, so that loads merge and upsert per bucket.
        .config("spark.climstar.stationBuckets", "4")
        .config("spark.checkpoint.dir", os.path.join(work, "checkpoints"))
        .config("spark.climstar.workDir", work)
        .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


def duck_over(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


@pytest.fixture(scope="session")
def duck001(sf001):
    return duck_over(sf001)
