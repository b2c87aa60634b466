"""Shared query helpers for loading tables and formatting profiles as flat reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.summary import ALL_STATISTICS, EXACT_STATISTICS, summarize
from tallyframe.sources.warehouse import FolderWarehouse

MODEL_KEY = ("org_id", "dataset_id")
POOLED_STATISTICS = (
    "n",
    "null_count",
    "n_finite",
    "min_value",
    "max_value",
    "mean",
    "m2",
)


def load(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Load a table from the warehouse in ``folder``."""
    return FolderWarehouse(spark, folder).table(table)


def segment(index: int, name: str) -> Column:
    """Return the segment value at ``index`` aliased as ``name``, or null if out of range."""
    return F.get("segment_values", index).alias(name)


def exact_report(profiles: DataFrame, *keys: str | Column) -> DataFrame:
    """Return ``keys`` with the counts, min, max, mean and standard deviation."""
    return summarize(profiles).select(*keys, *EXACT_STATISTICS)


def full_report(profiles: DataFrame, *keys: str | Column) -> DataFrame:
    """Return the ``exact_report`` columns plus the approximate median, distinct count and mode."""
    return summarize(profiles).select(*keys, *ALL_STATISTICS)
