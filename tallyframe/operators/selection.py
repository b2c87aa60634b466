"""Exact quantiles for groups of any size, without sorting or shuffling their values.

The k-th smallest value is found by iterative histogram refinement. Each scan counts the values per
bin, the cumulative count identifies the bin containing rank k, and the next scan is restricted to
that bin. Only bin counts are shuffled, and the number of bins per group is bounded. Two scans are
enough for most data; each additional scan narrows the range by a factor of several thousand.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.columns import (
    column,
    finite_or_null,
    require_columns,
    unpivot_values,
)
from tallyframe.functions.sketches import RANK_PERCENTS
from tallyframe.operators.joins import LookupJoiner, estimate_size_bytes
from tallyframe.storage import ObservedCounts, materialize, new_checkpoint_path

_BINS_PER_OCTAVE = 32
_BINS_PER_RANGE = 4096
# Offsets the binary exponent of even the smallest double, so magnitudes get positive bin indices.
_EXPONENT_BIAS = 1100


def exact_quantiles(
    df: DataFrame,
    keys: Mapping[str, Column],
    columns: Sequence[str],
    rank_percents: Sequence[int] = RANK_PERCENTS,
    *,
    direct_values: int = 100_000,
) -> DataFrame:
    """Compute ``n_values`` and ``quantile_value`` per group, numeric column and ``rank_percent``.

    Uses the nearest-rank method: the k-th smallest finite value, for the smallest k that reaches
    the percentage. A range with at most ``direct_values`` values gets one bin per distinct value.
    """
    require_columns(df, columns)
    group_cols = [*keys, "column_name"]
    values_df = df.select(
        *(key.alias(name) for name, key in keys.items()),
        unpivot_values(
            {name: finite_or_null(column(name)) for name in columns},
            "column_name",
            "value",
        ),
    )
    joiner = LookupJoiner(values_df, group_cols)
    checkpoint_dir = new_checkpoint_path(df.sparkSession, "quantiles")
    is_unresolved = F.coalesce(F.col("low") < F.col("high"), F.lit(False))
    ranges_df = _compute_initial_ranges(values_df, group_cols, rank_percents)
    resolved_dfs = []
    for iteration in itertools.count():
        metrics = ObservedCounts(
            open=F.count_if(is_unresolved), bytes=estimate_size_bytes(ranges_df)
        )
        ranges_df = materialize(
            metrics.watch(ranges_df), f"{checkpoint_dir}/{iteration}"
        )
        resolved_dfs.append(ranges_df.filter(~is_unresolved))
        if not metrics["open"]:
            break
        candidates_df = joiner.join(ranges_df.filter(is_unresolved), metrics["bytes"])
        ranges_df = _narrow_ranges(candidates_df, group_cols, direct_values)
    return reduce(DataFrame.unionByName, resolved_dfs).select(
        *group_cols, "rank_percent", "n_values", F.col("low").alias("quantile_value")
    )


def _compute_initial_ranges(
    values_df: DataFrame, group_cols: list[str], rank_percents: Sequence[int]
) -> DataFrame:
    """Find each rank's initial range using log-scale bins, which need no known min or max."""
    value = F.col("value")
    magnitude = F.floor((F.log2(F.abs(value)) + _EXPONENT_BIAS) * _BINS_PER_OCTAVE)
    bins_df = _compute_bin_stats(
        values_df,
        group_cols,
        F.when(value == 0, 0).otherwise(F.signum(value) * magnitude),
    )
    return _select_rank_bins(
        bins_df.withColumn(
            "n_values", F.sum("size").over(Window.partitionBy(*group_cols))
        )
        .withColumn("rank_percent", F.explode(F.lit(list(rank_percents))))
        .withColumn(
            "rank", F.expr("greatest((rank_percent * n_values + 99) div 100, 1)")
        ),
        group_cols,
    )


def _narrow_ranges(
    candidates_df: DataFrame, group_cols: list[str], direct_values: int
) -> DataFrame:
    """Narrow each range using equal-width bins, given values joined to their group's ranges."""
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    in_range_df = candidates_df.filter(value.between(low, high))
    equal_width_bin = F.floor((value - low) / (high - low) * _BINS_PER_RANGE)
    bin_expr = F.when(F.col("size") <= direct_values, value).otherwise(equal_width_bin)
    return _select_rank_bins(
        _compute_bin_stats(
            in_range_df, [*group_cols, "rank_percent", "n_values", "rank"], bin_expr
        ),
        group_cols,
    )


def _compute_bin_stats(
    values_df: DataFrame, group_cols: list[str], bin_expr: Column
) -> DataFrame:
    """Compute each bin's ``size``, min, max and the count of values ``before`` it in its group."""
    cumulative_count = F.sum("size").over(
        Window.partitionBy(*group_cols).orderBy("bin")
    )
    return (
        values_df.groupBy(*group_cols, bin_expr.alias("bin"))
        .agg(
            F.count("value").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .withColumn("before", cumulative_count - F.col("size"))
    )


def _select_rank_bins(bins_df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Select the bin containing each rank and make the rank relative to that bin."""
    rank_in_bin = F.col("rank") - F.col("before")
    return bins_df.filter(
        rank_in_bin.between(1, F.col("size")) | (F.col("n_values") == 0)
    ).select(
        *group_cols,
        "rank_percent",
        "n_values",
        rank_in_bin.alias("rank"),
        "size",
        "low",
        "high",
    )
