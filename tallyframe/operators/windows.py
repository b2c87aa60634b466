"""Merge stored profiles over rolling windows of periods.

Each window partition is one series with one row per period, so the date range bounds its size.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.columns import window_clause
from tallyframe.operators.merging import merge, merge_statistics
from tallyframe.operators.state import MEAN_RESIDUAL, series_columns


def trailing_profiles(daily_df: DataFrame, days: int = 7) -> DataFrame:
    """Merge each stored day's profile with those of the preceding ``days - 1`` calendar days.

    Missing days don't extend the window; ``days_present`` counts the days in it that have rows.
    """
    daily_df = merge(daily_df.drop("metadata").withColumn(MEAN_RESIDUAL, F.lit(0.0)))
    series_cols = series_columns(daily_df)
    frame = f"ORDER BY unix_date(date(period)) RANGE BETWEEN {days - 1} PRECEDING AND CURRENT ROW"
    over_clause = window_clause(series_cols, frame)
    days_present = F.expr(f"int(count(*) {over_clause}) AS days_present")
    select_over_window = partial(daily_df.select, *series_cols, "period", days_present)
    return merge_statistics(daily_df, select_over_window, over_clause).drop(
        MEAN_RESIDUAL
    )


def cumulative_distinct(monthly_df: DataFrame, recent_months: int = 3) -> DataFrame:
    """Estimate distinct counts per month, over the last ``recent_months`` months, and to date.

    Windows span calendar months. Sketches are unioned rather than summed, so a value seen in
    several months is counted once.
    """
    series_cols = series_columns(monthly_df)
    cumulative_window = Window.partitionBy(*series_cols).orderBy(
        F.year("period") * 12 + F.month("period")
    )
    rolling_window = cumulative_window.rangeBetween(
        1 - recent_months, Window.currentRow
    )
    return monthly_df.select(
        *series_cols,
        "period",
        F.sum(F.col("n") - F.col("null_count"))
        .over(cumulative_window)
        .alias("values_to_date"),
        F.hll_sketch_estimate("hll").alias("distinct_month"),
        F.hll_sketch_estimate(F.hll_union_agg("hll").over(rolling_window)).alias(
            "distinct_recent"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("hll").over(cumulative_window)).alias(
            "distinct_to_date"
        ),
    )
