"""Shared pytest fixtures for the Spark session and test tables."""

from __future__ import annotations

import os
import sys
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.helpers import create_df, open_tables
from tests.rough_tables import write_dirty_tables

# Without its native library, Hadoop spawns a process for each file and directory it creates.
JVM_OPTIONS = "-XX:+UseParallelGC"
if sys.platform == "linux":
    JVM_OPTIONS += " -Djdk.lang.Process.launchMechanism=VFORK"


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with daylight saving time to expose time zone bugs."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.leafNodeDefaultParallelism", "3")
        .config("spark.sql.session.timeZone", "America/Chicago")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(data_root, tmp_path_factory) -> str:
    """Return the path of a mid-sized warehouse with added nulls, NaNs, duplicates and edge cases."""
    warehouse_dir = tmp_path_factory.mktemp("rough")
    write_dirty_tables(data_root / "sf0.01", warehouse_dir)
    return str(warehouse_dir)


@pytest.fixture(scope="session")
def db(tables):
    """Return a DuckDB connection over the same ``tables``."""
    return open_tables(tables)


@pytest.fixture(scope="module")
def result_of(request, spark, tables):
    """Run the module's ``query`` parameters concurrently and yield a result lookup function."""

    def run_query(query):
        result_df = query(spark.newSession(), tables)
        return spark.createDataFrame(result_df.toArrow(), result_df.schema)

    tests = [test for test in request.session.items if test.module is request.module]
    queries = [
        test.callspec.params["query"] for test in tests if "query" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    futures = {query: pool.submit(run_query, query) for query in queries}
    yield lambda query: futures[query].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def posts(spark):
    """Return nine posts covering day, week and month boundaries and every kind of missing value."""
    parse_ts = datetime.fromisoformat
    rows = [
        (1, parse_ts("2022-10-31 23:59:59.999999"), "story", False, 10, 1.0, "a"),
        (2, parse_ts("2022-11-01 00:00:00"), "story", False, 1, 1.0, "a"),
        (3, parse_ts("2022-11-01 06:00:00"), "story", True, 2, 3.0, "a"),
        (4, parse_ts("2022-11-01 12:00:00"), "comment", None, 3, float("nan"), ""),
        (5, parse_ts("2022-11-01 18:00:00"), "comment", False, 4, float("inf"), "b"),
        (6, parse_ts("2022-11-01 23:59:59.999999"), None, False, None, None, None),
        (7, parse_ts("2022-11-06 23:00:00"), "job", False, None, None, "c"),
        (8, parse_ts("2022-11-07 00:00:00"), "story", False, 7, 0.5, "a"),
        (9, None, "story", False, 9, 9.0, "z"),
    ]
    schema = (
        "id bigint, ts timestamp_ntz, kind string, dead boolean, score bigint, ratio double,"
        " title string"
    )
    return create_df(spark, rows, schema)
