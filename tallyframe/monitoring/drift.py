"""Measure a column's distribution drift relative to a baseline time range.

The baseline is attached using windows partitioned by series, or by series and value. Each partition
has one row per period, so its size is bounded by the number of periods regardless of data skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions import sketches
from tallyframe.functions.columns import column, require_columns, unpivot_values
from tallyframe.functions.event_time import event_time, utc_literal
from tallyframe.functions.periods import Frequency, time_bucket
from tallyframe.operators.state import series_columns

_GRID_SIZE = 200


def distribution_drift(profiles_df: DataFrame, baseline_before: date) -> DataFrame:
    """Estimate each post-baseline period's Kolmogorov-Smirnov distance from the merged baseline.

    ``ks_est`` comes from the quantile sketches and is typically within 0.02 of the exact distance.
    It is null if the period (``n_finite``) or the baseline (``baseline_n``) has no values.
    """
    series_keys = series_columns(profiles_df)
    series_window = Window.partitionBy(*series_keys)
    baseline_sketch = F.expr(
        sketches.merged_quantile_sketch("IF(is_baseline, kll, NULL)")
    )
    baseline_size = F.expr("sum(IF(is_baseline, n_finite, 0))")
    grids = (
        F.expr(sketches.quantile_grid(name, _GRID_SIZE)) for name in ("kll", "baseline")
    )
    return (
        profiles_df.withColumn(
            "is_baseline", F.col("period") < utc_literal(baseline_before)
        )
        .withColumns(
            {
                "baseline": baseline_sketch.over(series_window),
                "baseline_n": baseline_size.over(series_window),
            }
        )
        .filter("NOT is_baseline")
        .select(
            *series_keys,
            "period",
            "n_finite",
            "baseline_n",
            _ks_distance(*grids).alias("ks_est"),
        )
    )


def _ks_distance(left: Column, right: Column) -> Column:
    """Compute the maximum difference between the empirical CDFs of two equal-length arrays.

    Scans both arrays in sorted order. To handle ties, the running difference is evaluated only
    where the value changes.
    """

    def build_cdf_steps(values: Column, step: int) -> Column:
        return F.transform(
            values, lambda x: F.struct(x.alias("x"), F.lit(step).alias("step"))
        )

    def build_state(x: Column, running_diff: Column, max_diff: Column) -> Column:
        return F.struct(
            x.alias("x"), running_diff.alias("lead"), max_diff.alias("greatest")
        )

    def update_state(acc: Column, point: Column) -> Column:
        abs_diff = F.when(point["x"] != acc["x"], F.abs(acc["lead"]))
        return build_state(
            point["x"],
            acc["lead"] + point["step"],
            F.greatest(acc["greatest"], abs_diff),
        )

    points = F.sort_array(
        F.concat(build_cdf_steps(left, 1), build_cdf_steps(right, -1))
    )
    initial_state = build_state(F.lit(None).cast("double"), F.lit(0), F.lit(0))
    return F.aggregate(points, initial_state, update_state)["greatest"] / _GRID_SIZE


def category_drift(
    df: DataFrame,
    date_column: str,
    freq: str | Frequency,
    columns: Sequence[str],
    baseline_before: date,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the Hellinger distance of each later period's category distribution from the baseline.

    Also returns the period's value count (``n_values``), the number of distinct values absent from
    the baseline (``new_values``) and the number of rows with those values (``new_rows``). Counts
    are exact rather than sketch-based, so a new category is detected while it is still rare.
    """
    require_columns(df, [*by, *columns])
    event_ts = event_time(df, date_column)
    period = F.when(
        event_ts >= utc_literal(baseline_before), time_bucket(event_ts, freq)
    )
    string_cols = {name: column(name).cast("string") for name in columns}
    series_keys = [*by, "column_name"]
    is_baseline = F.col("period").isNull()

    def sum_over_baseline(count_column: str, *extra_keys: str) -> Column:
        masked_count = F.when(is_baseline, F.col(count_column)).otherwise(0)
        return F.sum(masked_count).over(Window.partitionBy(*series_keys, *extra_keys))

    current_count = F.col("now")
    baseline_count = F.col("then")
    ratio = F.when(current_count > 0, baseline_count / current_count)
    period_stats_df = (
        df.filter(event_ts.isNotNull())
        .select(
            *by,
            period.alias("period"),
            unpivot_values(string_cols, "column_name", "value"),
        )
        .groupBy(*series_keys, "value", "period")
        .agg(F.count("value").alias("now"))
        .withColumn("then", sum_over_baseline("now", "value"))
        .groupBy(*series_keys, "period")
        .agg(
            F.sum(current_count).alias("n_values"),
            F.count_if((current_count > 0) & (baseline_count == 0)).alias("new_values"),
            F.sum(F.when(baseline_count == 0, current_count).otherwise(0)).alias(
                "new_rows"
            ),
            F.sum(F.sqrt(current_count.cast("double") * baseline_count)).alias(
                "overlap"
            ),
            F.when(F.min(ratio) == F.max(ratio), F.sum(baseline_count)).alias(
                "in_proportion"
            ),
        )
        .withColumn("baseline_n", sum_over_baseline("n_values"))
    )
    # The squared distance is 1 - sum(sqrt(p * q)), where only shared values contribute to the sum.
    # Detect identical distributions from the counts, as rounding would give a distance of 1e-8.
    current_size = F.col("n_values")
    baseline_size = F.col("baseline_n")
    bhattacharyya_coeff = F.col("overlap") / F.sqrt(
        current_size.cast("double") * baseline_size
    )
    distance = F.when(F.col("in_proportion") == baseline_size, 0.0).otherwise(
        F.sqrt(F.greatest(1 - bhattacharyya_coeff, F.lit(0.0)))
    )
    return period_stats_df.filter(~is_baseline).select(
        *by,
        "period",
        "column_name",
        "n_values",
        "new_values",
        "new_rows",
        F.when((current_size > 0) & (baseline_size > 0), distance).alias("hellinger"),
    )
