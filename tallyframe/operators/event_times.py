"""Data quality checks for the date columns used to bucket profiles into periods."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.columns import column, unpivot_values
from tallyframe.functions.event_time import event_time, parse_status
from tallyframe.functions.periods import Frequency, time_bucket


def drop_null_time(df: DataFrame, date_column: str) -> DataFrame:
    """Drop rows with a null event time, leaving the rows that profiles include."""
    return df.filter(event_time(df, date_column).isNotNull())


def null_time_audit(df: DataFrame, date_columns: Sequence[str]) -> DataFrame:
    """Count, per date column, the rows profiling keeps and those it drops for a null event time."""
    non_null_counts = F.map_from_arrays(
        F.lit(list(date_columns)),
        F.array(
            *(F.count(event_time(df, name, strict=False)) for name in date_columns)
        ),
    )
    dropped_count = F.col("total_rows") - F.col("kept_rows")
    return (
        df.agg(F.count("*").alias("total_rows"), non_null_counts.alias("kept"))
        .select("total_rows", F.explode("kept").alias("date_column", "kept_rows"))
        .select(
            "date_column",
            "total_rows",
            "kept_rows",
            dropped_count.alias("dropped_rows"),
            F.try_divide(dropped_count, F.col("total_rows")).alias("dropped_share"),
        )
    )


def with_parsed_time(
    df: DataFrame, text_column: str, *, strict: bool = True
) -> DataFrame:
    """Add ``parsed_time`` and ``status`` (ok, missing or bad). Strict mode fails on bad values."""
    return df.withColumn(
        "parsed_time", event_time(df, text_column, strict=strict)
    ).withColumn("status", parse_status(column(text_column), F.col("parsed_time")))


def period_coverage(
    df: DataFrame, event_times: Mapping[str, Column], freq: str | Frequency = "D"
) -> DataFrame:
    """Summarize the distribution of rows across periods for each of the named ``event_times``.

    Returns one row per ``date_column`` and ``period``, with ``n``, ``first_time`` and
    ``last_time``. Rows with a null event time are counted under a null period.
    """
    return (
        df.select(unpivot_values(event_times, "date_column", "time"))
        .groupBy("date_column", time_bucket(F.col("time"), freq).alias("period"))
        .agg(
            F.count("*").alias("n"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )
