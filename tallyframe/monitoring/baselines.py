"""Outlier-robust baselines computed with iterative sigma clipping."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.columns import (
    column,
    finite_or_null,
    named,
    require_columns,
    unpivot_values,
)
from tallyframe.functions.moments import moment_aggregates, sample_stddev
from tallyframe.operators.joins import LookupJoiner, estimate_size_bytes
from tallyframe.operators.merging import merge_by
from tallyframe.storage import ObservedCounts, materialize, new_checkpoint_path

# Fraction of a group in each tail. Tails are stored as one row per distinct value.
_TAIL_SHARE = 0.125


def clipped_moments(
    df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    *,
    sigmas: float = 3.0,
    max_passes: int = 10,
) -> DataFrame:
    """Compute moments per group and column after iteratively removing outliers.

    Each pass drops values more than ``sigmas`` standard deviations from the mean of the remaining
    values. ``n_finite`` is the initial value count, ``n_kept`` the final count, and ``rounds`` the
    number of passes that dropped at least one value.

    Clipping only affects a group's tails, so the central values (the core) are pre-aggregated into
    one summary row, and each pass runs on that row and the materialized tails. This takes two scans
    of the source, plus rescans only if a clipping bound moves into the core.
    """
    require_columns(df, [*by, *columns])
    group_keys = [*by, "column_name"]
    finite_cols = {name: finite_or_null(column(name)) for name in columns}
    values_df = df.select(*by, unpivot_values(finite_cols, "column_name", "value"))
    source_joiner = LookupJoiner(values_df, group_keys)
    checkpoint_dir = new_checkpoint_path(df.sparkSession, "clipping")

    def is_within_bounds(name: str) -> Column:
        is_within_sigmas = F.abs(F.col(name) - F.col("centre")) <= F.col("reach")
        return F.col(name).between(F.col("low"), F.col("high")) & is_within_sigmas

    bound_cols = {
        "low": F.col("min_value"),
        "high": F.col("max_value"),
        "centre": F.col("mean"),
        "reach": sigmas * F.col("stddev"),
        "n_at_start": F.col("n_at_start"),
    }
    max_deviation = F.expr("greatest(max_value - mean, mean - min_value)")
    has_outliers = F.coalesce(max_deviation > bound_cols["reach"], F.lit(False))

    def checkpoint_state(
        state_df: DataFrame, name: str
    ) -> tuple[DataFrame, ObservedCounts]:
        state_df = state_df.withColumn(
            "stddev", F.expr(sample_stddev("m2", "n_finite"))
        )
        counts = {
            "unsettled": F.count_if(has_outliers),
            "cut_cores": F.count_if("has_cut_core"),
        }
        metrics = ObservedCounts(bytes=estimate_size_bytes(state_df), **counts)
        return materialize(metrics.watch(state_df), f"{checkpoint_dir}/{name}"), metrics

    initial_df = _summarize_groups(values_df, group_keys).withColumn(
        "n_at_start", F.col("n_finite")
    )
    state_df, metrics = checkpoint_state(initial_df, "whole")
    result_dfs, summary_joiner = [], None
    for iteration in range(max_passes + 1):
        is_final = ~has_outliers | F.lit(iteration == max_passes)
        result_dfs.append(
            state_df.filter(is_final).select(
                *group_keys, *_build_result_columns(iteration)
            )
        )
        if iteration == max_passes or not metrics["unsettled"]:
            break
        unconverged_df = state_df.filter(has_outliers).withColumns(bound_cols)
        size_bytes = metrics["bytes"]
        if summary_joiner is None:
            ranges_df = unconverged_df.select(
                *group_keys, "low", "high", "core_low", "core_high"
            )
            summaries_df = _summarize_core_and_tails(
                source_joiner.join(ranges_df, size_bytes), group_keys
            )
            summary_joiner = LookupJoiner(
                materialize(summaries_df, f"{checkpoint_dir}/parts-{iteration}"),
                group_keys,
            )
        bounds_df = unconverged_df.select(*group_keys, *bound_cols)
        merge_keys = [*group_keys, "n_at_start"]
        is_unclipped = is_within_bounds("min_value") & is_within_bounds("max_value")
        remaining_df = summary_joiner.join(bounds_df, size_bytes).filter(
            is_unclipped | F.expr("min_value < max_value")
        )
        merged_df = merge_by(
            remaining_df.withColumn("has_cut_core", ~is_unclipped),
            merge_keys,
            has_cut_core=F.max,
        )
        state_df, metrics = checkpoint_state(merged_df, f"merged-{iteration}")
        if metrics["cut_cores"]:
            inliers_df = source_joiner.join(bounds_df, size_bytes).filter(
                is_within_bounds("value")
            )
            summary_joiner = None
            state_df, metrics = checkpoint_state(
                _summarize_groups(inliers_df, merge_keys), f"reread-{iteration}"
            )
    return reduce(DataFrame.unionByName, result_dfs)


def _summarize_groups(values_df: DataFrame, group_keys: list[str]) -> DataFrame:
    """Compute each group's moments and the percentile bounds of its core."""
    core_sql = f"approx_percentile(value, array({_TAIL_SHARE}, {1 - _TAIL_SHARE}), 200)"
    statistics = {
        **moment_aggregates("value"),
        "core_low": f"{core_sql}[0]",
        "core_high": f"{core_sql}[1]",
    }
    return values_df.groupBy(*group_keys).agg(
        *named(statistics), F.lit(False).alias("has_cut_core")
    )


def _summarize_core_and_tails(values_df: DataFrame, group_keys: list[str]) -> DataFrame:
    """Aggregate each group's in-range values into a core row and a row per distinct tail value."""
    tail = F.expr("IF(value BETWEEN core_low AND core_high, NULL, value) AS tail")
    inliers_df = values_df.filter("value BETWEEN low AND high")
    return (
        inliers_df.groupBy(*group_keys, tail)
        .agg(*named(moment_aggregates("value")))
        .drop("tail")
    )


def _build_result_columns(num_passes: int) -> list[Column]:
    counts = {"n_finite": "n_at_start", "rounds": str(num_passes), "n_kept": "n_finite"}
    return [*named(counts), *map(F.col, ("min_value", "max_value", "mean", "stddev"))]
