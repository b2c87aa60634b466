"""Suggest rule thresholds from historical profiles and backtest how often they would alert."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.columns import unpivot_values
from tallyframe.functions.event_time import utc_literal
from tallyframe.monitoring.rules import DATASET_KEYS, METRICS

METRIC_KEYS = (*DATASET_KEYS, "column_name", "metric")

# Differences below this tolerance, scaled by max(1, |bound|), are treated as floating-point error.
_FLOAT_TOLERANCE = 1e-9


def suggest_limits(
    daily_df: DataFrame,
    rules_df: DataFrame,
    backtest_start: date,
    *,
    min_days: int = 14,
    iqr_multiplier: float = 3.0,
) -> DataFrame:
    """Suggest bounds for each daily profile metric that has no rule in ``rules_df``.

    The bounds are Tukey fences, ``iqr_multiplier`` interquartile ranges outside the quartiles of the
    ``training_days`` before ``backtest_start``. At least ``min_days`` training days are required.
    Backtesting on the remaining ``checked_days`` gives ``failed_days`` and ``first_failed_day``.
    Each metric's collected history is bounded in size by the number of days.
    """
    metrics = unpivot_values(
        {name: F.expr(sql) for name, sql in METRICS.items()}, "metric", "value"
    )
    values_df = daily_df.select(*DATASET_KEYS, "column_name", "period", metrics).filter(
        "value IS NOT NULL"
    )
    is_backtest = F.col("period") >= utc_literal(backtest_start)
    history_df = values_df.groupBy(*METRIC_KEYS).agg(
        F.sort_array(F.collect_list(F.when(~is_backtest, F.col("value")))).alias(
            "training"
        ),
        F.collect_list(F.when(is_backtest, F.struct("period", "value"))).alias("trial"),
    )
    training_days = F.size("training").cast("long")
    q1, q3 = (
        F.element_at("training", F.ceil(training_days * n / 4).cast("int"))
        for n in (1, 3)
    )
    margin = iqr_multiplier * (q3 - q1)
    low = F.col("low_bound")
    high = F.col("high_bound")

    def is_out_of_bounds(day: Column) -> Column:
        return (low - day["value"] > _bound_tolerance(low)) | (
            day["value"] - high > _bound_tolerance(high)
        )

    return (
        history_df.filter(training_days >= min_days)
        .join(rules_df, list(METRIC_KEYS), "left_anti")
        .withColumn("low_bound", _snap_to_zero(q1 - margin))
        .withColumn("high_bound", _snap_to_zero(q3 + margin))
        .withColumn("failed", F.filter("trial", is_out_of_bounds))
        .select(
            *METRIC_KEYS,
            training_days.alias("training_days"),
            low,
            high,
            F.size("trial").cast("long").alias("checked_days"),
            F.size("failed").cast("long").alias("failed_days"),
            F.array_min("failed.period").cast("date").alias("first_failed_day"),
        )
    )


def as_rules(suggestions_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Convert suggestions to the schema of ``rules_df``, with IDs outside its existing ID range."""
    min_id, max_id = (
        value or 0 for value in rules_df.agg(F.min("rule_id"), F.max("rule_id")).first()
    )
    offset = F.monotonically_increasing_id() + 1
    rule_id = max_id + offset if max_id < 2**62 else min_id - offset
    return suggestions_df.withColumn("rule_id", rule_id).select(*rules_df.columns)


def _bound_tolerance(bound: Column) -> Column:
    return _FLOAT_TOLERANCE * F.greatest(F.lit(1.0), F.abs(bound))


def _snap_to_zero(bound: Column) -> Column:
    return F.when(F.abs(bound) <= _FLOAT_TOLERANCE, 0.0).otherwise(bound)
