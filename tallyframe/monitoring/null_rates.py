"""Detect sudden increases or decreases in a column's null rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.periods import day_number
from tallyframe.operators.merging import merge
from tallyframe.operators.state import series_columns

# Prevents rounding error from raising an alert when a change such as 0.4 - 0.3 equals the threshold.
_FLOAT_TOLERANCE = 1e-12


def null_rate_changes(
    daily_df: DataFrame, days: int = 14, threshold: float = 0.1
) -> DataFrame:
    """Compare each day's ``null_rate`` with the ``baseline_rate`` over the preceding ``days``.

    ``alert`` is true if the rates differ by more than ``threshold``.
    """
    series_keys = series_columns(daily_df)
    series_window = Window.partitionBy(*series_keys).orderBy(
        day_number(F.col("period"))
    )
    baseline_window = series_window.rangeBetween(-days, -1)
    abs_diff = F.abs(F.col("null_rate") - F.col("baseline_rate"))
    row_count = F.col("n")
    baseline_count = F.sum("n").over(baseline_window)
    return (
        merge(daily_df.select(*series_keys, "period", "n", "null_count"))
        .select(
            *series_keys,
            "period",
            "n",
            F.when(row_count > 0, F.col("null_count") / row_count).alias("null_rate"),
            F.when(
                baseline_count > 0,
                F.sum("null_count").over(baseline_window) / baseline_count,
            ).alias("baseline_rate"),
        )
        .withColumn(
            "alert", F.coalesce(abs_diff > threshold + _FLOAT_TOLERANCE, F.lit(False))
        )
    )
