"""Derive summary statistics from the mergeable state of profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions import sketches
from tallyframe.functions.columns import named
from tallyframe.functions.moments import sample_stddev
from tallyframe.operators.state import SKETCHES, key_columns, moment_weight_column

EXACT_STATISTICS = ("n", "null_count", "min_value", "max_value", "mean", "stddev")
ALL_STATISTICS = (*EXACT_STATISTICS, "median", "distinct_est", "top_item")


def summarize(profiles_df: DataFrame) -> DataFrame:
    """Add ``n_values`` and ``stddev``, and replace each available sketch with its estimate.

    ``median`` is an observed value of a numeric column. ``distinct_est`` estimates the distinct
    non-null values of a numeric, boolean or string column. ``top_item`` is the most frequent value
    of an integer, boolean or string column, or null if none stands out.
    """
    input_cols = profiles_df.columns
    derived_exprs = {
        "n_values": "n - null_count",
        "stddev": sample_stddev("m2", moment_weight_column(profiles_df)),
    }
    if "kll" in input_cols:
        derived_exprs["median"] = f"{sketches.quantiles('kll', [0.5])}[0]"
    if "hll" in input_cols:
        derived_exprs["distinct_est"] = "hll_sketch_estimate(hll)"
    if "frequent" in input_cols:
        derived_exprs["top_item"] = sketches.top_item("frequent")
    return profiles_df.select("*", *named(derived_exprs)).drop(*SKETCHES)


def quantile_table(
    profiles_df: DataFrame, rank_percents: Sequence[int] = sketches.RANK_PERCENTS
) -> DataFrame:
    """Return ``n_finite`` and ``quantile_est`` for each profiled column and ``rank_percent``."""
    estimates = F.expr(
        sketches.quantiles("kll", [percent / 100 for percent in rank_percents])
    )
    keys = key_columns(profiles_df)
    return (
        profiles_df.select(*keys, "n_finite", estimates.alias("estimates"))
        .select(
            "*", F.posexplode(F.lit(list(rank_percents))).alias("at", "rank_percent")
        )
        .select(
            *keys,
            "rank_percent",
            "n_finite",
            F.get("estimates", "at").alias("quantile_est"),
        )
    )


def frequent_item_table(profiles_df: DataFrame) -> DataFrame:
    """Return ``n_values`` and ``count_est`` for each profiled column and frequent ``item``."""
    keys = key_columns(profiles_df)
    return profiles_df.select(
        *keys,
        (F.col("n") - F.col("null_count")).alias("n_values"),
        F.inline(F.expr(sketches.frequent_items("frequent"))),
    ).select(*keys, "item", "n_values", F.col("count").alias("count_est"))
