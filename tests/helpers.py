"""Helpers for building small inputs and comparing results with DuckDB or brute force."""

from __future__ import annotations

import math
import statistics
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyframe.sources.files import read_file_stream
from tallyframe.streaming.job import StreamJob

at = datetime.fromisoformat

_TYPE_CLASSES = {"BIGINT": "integral", "INTEGER": "integral", "SMALLINT": "integral"}
_TYPE_CLASSES |= {
    "DOUBLE": "fractional",
    "FLOAT": "fractional",
    "DECIMAL": "fractional",
}
_TYPE_CLASSES |= {"BOOLEAN": "boolean", "VARCHAR": "string"}


def create_df(spark: SparkSession, rows: Sequence[tuple], ddl: str) -> DataFrame:
    """Create a DataFrame from literal rows without using Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def rows_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect rows into a dict by unique key. Composite keys are tuples."""
    rows = {}
    for row in df.collect():
        key = tuple(tuple(row[k]) if isinstance(row[k], list) else row[k] for k in keys)
        key = key if len(keys) > 1 else key[0]
        assert key not in rows, f"key {key} occurs twice"
        rows[key] = row
    return rows


def values_by_key(df: DataFrame, column: str, *keys: str) -> dict:
    return {
        key: row[column]
        for key, row in rows_by_key(df.select(*keys, column), *keys).items()
    }


def approx(expected):
    return pytest.approx(expected, rel=1e-8, abs=1e-9, nan_ok=True)


def open_tables(folder: str | Path) -> duckdb.DuckDBPyConnection:
    db = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        db.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return db


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance."""
    assert len(actual) == len(expected)
    float_cols = {
        name
        for row in actual + expected
        for name in row
        if isinstance(row[name], float)
    }

    def sort_key(row: dict) -> list[str]:
        return [repr(row[name]) for name in sorted(row) if name not in float_cols]

    for got, want in zip(sorted(actual, key=sort_key), sorted(expected, key=sort_key)):
        if got != want:
            assert got == {
                k: approx(v) if isinstance(v, float) else v for k, v in want.items()
            }


def assert_matches_sql(df: DataFrame, db: duckdb.DuckDBPyConnection, sql: str) -> None:
    result = db.sql(sql)
    expected = [dict(zip(result.columns, row)) for row in result.fetchall()]
    assert expected, "the comparison would prove nothing"
    assert_same_rows(records(df), expected)


def collect_grouped_values(
    db: duckdb.DuckDBPyConnection, source: str, keys: Sequence[str], columns: str = "*"
) -> tuple[dict[tuple, list], dict[str, str]]:
    """Return the values grouped by ``keys`` and column name, and each column's type class."""
    result = db.sql(
        f"SELECT {', '.join([*(f'({key}) AS _' for key in keys), columns])} FROM {source}"
    )
    names = result.columns[len(keys) :]
    types = [str(dtype).split("(")[0] for dtype in result.types[len(keys) :]]
    groups = defaultdict(list)
    for row in result.fetchall():
        for name, value in zip(names, row[len(keys) :]):
            groups[(*row[: len(keys)], name)].append(value)
    return groups, {
        name: _TYPE_CLASSES.get(dtype, "object") for name, dtype in zip(names, types)
    }


def finite_values(values: Sequence) -> list[float]:
    return [
        float(value) for value in values if value is not None and math.isfinite(value)
    ]


def sigma_clip(values: Sequence[float]) -> tuple[np.ndarray, int]:
    """Apply up to ten passes of three-sigma clipping.

    Return the inliers and the number of passes that removed outliers.
    """
    inliers, passes = np.array(values), 0
    while passes < 10 and len(inliers) > 1:
        in_bounds = np.abs(inliers - inliers.mean()) <= 3 * inliers.std(ddof=1)
        if in_bounds.all():
            break
        inliers, passes = inliers[in_bounds], passes + 1
    return inliers, passes


def distinct_count(values: Sequence) -> int:
    return len(
        {"nan" if value != value else value for value in values if value is not None}
    )


def item_counts(values: Sequence) -> Counter:
    non_null = (value for value in values if value is not None)
    return Counter(
        str(value).lower() if isinstance(value, bool) else str(value)
        for value in non_null
    )


def assert_distinct_estimate(estimate: int, values: Sequence) -> None:
    exact = distinct_count(values)
    assert abs(estimate - exact) <= (max(0.05 * exact, 1) if exact else 0)


def assert_quantile(
    estimate: float | None, numbers: Sequence[float], quantile: float
) -> None:
    if not numbers:
        assert estimate is None
        return
    assert estimate in numbers
    assert sum(x < estimate for x in numbers) <= (quantile + 0.03) * len(numbers)
    assert sum(x <= estimate for x in numbers) >= (quantile - 0.03) * len(numbers)


def assert_full_profiles(
    report: DataFrame,
    db: duckdb.DuckDBPyConnection,
    source: str,
    keys: Mapping[str, str],
    columns: str = "*",
) -> None:
    """Assert that each statistic in ``report`` is exact or within tolerance for ``source``."""
    groups, type_classes = collect_grouped_values(
        db, source, list(keys.values()), columns
    )
    profiles = rows_by_key(report, *keys, "column_name")
    assert groups and profiles.keys() == groups.keys()
    for key, values in groups.items():
        profile = profiles[key]
        type_class = type_classes[key[-1]]
        numbers = (
            finite_values(values) if type_class in ("integral", "fractional") else []
        )
        assert (profile.n, profile.null_count) == (len(values), values.count(None)), key
        assert profile.min_value == min(numbers, default=None), key
        assert profile.max_value == max(numbers, default=None), key
        assert profile.mean == (
            approx(statistics.fmean(numbers)) if numbers else None
        ), key
        assert profile.stddev == (
            approx(statistics.stdev(numbers)) if numbers[1:] else None
        ), key
        assert_quantile(profile.median, numbers, 0.5)
        if type_class == "object":
            assert profile.distinct_est is None, key
        else:
            assert_distinct_estimate(profile.distinct_est, values)
        counts = (
            item_counts(values)
            if type_class in ("integral", "boolean", "string")
            else Counter()
        )
        max_count = max(counts.values(), default=0)
        if profile.top_item is None:
            assert max_count <= 0.05 * len(values), key
        else:
            assert counts[profile.top_item] >= max(
                max_count - 0.03 * len(values), 1
            ), key


class LandingZone:
    """A landing directory that supplies batches of rows to a streaming job."""

    def __init__(self, spark: SparkSession, folder: Path, ddl: str):
        self.spark = spark
        self.folder = folder
        self.ddl = ddl

    def feed(
        self, rows: Sequence[tuple], job_type: type[StreamJob], *args, **options
    ) -> StreamJob:
        """Append ``rows``, if any, then process all available input with a new job instance."""
        if rows:
            batch_df = create_df(self.spark, rows, self.ddl).coalesce(1)
            batch_df.write.mode("append").parquet(f"{self.folder}/landing")
        stream = read_file_stream(
            self.spark, f"{self.folder}/landing", "parquet", self.ddl
        )
        job = job_type(stream, f"{self.folder}/job", *args, **options)
        job.catch_up(state_partitions=2)
        return job
