"""Multivariate anomaly detection on a dataset's per-period column means."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.event_time import utc_literal


def detect_anomalous_periods(
    profiles: DataFrame,
    dataset_keys: Sequence[str],
    columns: Sequence[str],
    training_cutoff: date,
    *,
    threshold: float = 4.5,
    shrinkage: float = 0.1,
    min_training: int = 10,
) -> DataFrame:
    """Compute the Mahalanobis ``distance`` of each period's means from the training distribution.

    Correlations are shrunk towards zero by ``shrinkage`` to keep the covariance matrix invertible.
    Periods with a missing mean are dropped. The distance is null if a dataset has too few training
    periods or a mean that is constant across them. Each window partition holds one row per period
    of a single dataset.
    """
    mean_columns = [f"mean_{index}" for index in range(len(columns))]
    periods = (
        profiles.groupBy(*dataset_keys, "period")
        .agg(
            *(
                F.max(F.when(F.col("column_name") == name, F.col("mean"))).alias(
                    mean_column
                )
                for name, mean_column in zip(columns, mean_columns)
            )
        )
        .dropna(subset=mean_columns)
        .withColumn("is_training", F.col("period") < utc_literal(training_cutoff))
    )
    window = Window.partitionBy(*dataset_keys)
    training_means = [
        F.when(F.col("is_training"), F.col(mean_column)) for mean_column in mean_columns
    ]
    stats = {"is_learnable": F.count(training_means[0]).over(window) >= min_training}
    for i, mean_i in enumerate(training_means):
        stats["is_learnable"] &= F.min(mean_i).over(window) < F.max(mean_i).over(window)
        stats[f"d_{i}"] = F.col(mean_columns[i]) - F.avg(mean_i).over(window)
        stats[f"c_{i}_{i}"] = F.var_samp(mean_i).over(window)
        for j, mean_j in enumerate(training_means[:i]):
            stats[f"c_{i}_{j}"] = (1 - shrinkage) * F.covar_samp(mean_i, mean_j).over(
                window
            )
    reduced, squared_distance = _compute_squared_mahalanobis(
        periods.withColumns(stats), len(columns)
    )
    distance = F.when(F.col("is_learnable"), F.sqrt(squared_distance))
    return reduced.select(
        *dataset_keys, "period", "is_training", distance.alias("distance")
    ).withColumn("is_unusual", F.coalesce(F.col("distance") > threshold, F.lit(False)))


def _compute_squared_mahalanobis(
    df: DataFrame, num_features: int
) -> tuple[DataFrame, Column]:
    """Compute d' * inverse(C) * d per row from deviations ``d_i`` and C's lower triangle ``c_i_j``.

    Gaussian elimination diagonalizes C, reducing the quadratic form to the sum of d_i^2 / c_i_i.
    """
    for pivot in range(num_features - 1):
        updates = {}
        for i in range(pivot + 1, num_features):
            factor = F.try_divide(f"c_{i}_{pivot}", f"c_{pivot}_{pivot}")
            updates[f"d_{i}"] = F.col(f"d_{i}") - factor * F.col(f"d_{pivot}")
            for j in range(pivot + 1, i + 1):
                updates[f"c_{i}_{j}"] = F.col(f"c_{i}_{j}") - factor * F.col(
                    f"c_{j}_{pivot}"
                )
        df = df.withColumns(updates)
    return df, sum(
        F.try_divide(F.col(f"d_{i}") ** 2, f"c_{i}_{i}") for i in range(num_features)
    )
