"""Histograms derived from quantile sketches, with bin edges shared by all periods of a column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.sketches import QUANTILE_K, quantile_grid
from tallyframe.operators.state import series_columns

# Finer than the sketch itself, so that counts are exact whenever the sketch is.
_GRID_SIZE = 2 * QUANTILE_K


def compute_histograms(profiles: DataFrame, bins: int = 10) -> DataFrame:
    """Return one row per numeric column, period and equal-width bin of the column's all-time range.

    Each bin covers the interval (``low_edge``, ``high_edge``]; the first also includes the
    minimum. A period's ``count_est`` values sum to its ``n_finite``.
    """
    series_keys = series_columns(profiles)
    series_window = Window.partitionBy(*series_keys)
    low, high = F.col("low"), F.col("high")

    def compute_edge(index: Column) -> Column:
        edge = F.least(low + (high / bins - low / bins) * index, high)
        return F.when(index == bins, high).otherwise(edge)

    def estimate_cumulative_count(edge: Column, index: Column) -> Column:
        fraction = (
            F.array_size(F.filter("grid", lambda value: value <= edge)) / _GRID_SIZE
        )
        return F.when(index == 0, 0).otherwise(
            F.rint(fraction * F.col("n_finite")).cast("bigint")
        )

    bin_number = F.col("bin_number")
    edges = F.col("edges")
    cumulative = F.col("cumulative")
    return (
        profiles.filter(F.col("n_finite") > 0)
        .withColumns(
            {
                "low": F.min("min_value").over(series_window),
                "high": F.max("max_value").over(series_window),
            }
        )
        .withColumn("grid", F.expr(quantile_grid("kll", _GRID_SIZE)))
        .withColumn(
            "edges", F.transform(F.sequence(F.lit(0), F.lit(bins)), compute_edge)
        )
        .withColumn("cumulative", F.transform(edges, estimate_cumulative_count))
        .withColumn("bin_number", F.explode(F.sequence(F.lit(1), F.lit(bins))))
        .select(
            *series_keys,
            "period",
            bin_number,
            edges[bin_number - 1].alias("low_edge"),
            edges[bin_number].alias("high_edge"),
            "n_finite",
            (cumulative[bin_number] - cumulative[bin_number - 1]).alias("count_est"),
        )
    )
