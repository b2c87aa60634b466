"""Change point detection on daily means, using binary segmentation (Scott and Knott 1974)."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.columns import is_finite
from tallyframe.functions.moments import pooled_mean
from tallyframe.operators.state import series_columns


def split_at_change_points(
    daily_df: DataFrame, min_days: int = 7, max_cost_ratio: float = 0.6
) -> DataFrame:
    """Split each series of daily means into intervals of approximately constant ``level``.

    An interval's cost is the sum of squared deviations of its daily means. It is split at the point
    that minimizes the total cost of both sides, each at least ``min_days`` long, if that total is
    below ``max_cost_ratio`` times the unsplit cost. Series are processed in parallel, each as a
    single array with at most one value per calendar day.
    """
    series_keys = series_columns(daily_df)
    days = F.col("history.day")
    start = F.col("start")
    day_count = F.col("day_count")
    return (
        daily_df.where((F.col("n_finite") > 0) & is_finite(F.col("mean")))
        .groupBy(*series_keys, F.col("period").cast("date").alias("day"))
        .agg(F.expr(pooled_mean("n_finite")).alias("mean"))
        .groupBy(*series_keys)
        .agg(F.sort_array(F.collect_list(F.struct("day", "mean"))).alias("history"))
        .withColumn(
            "stretches",
            _build_change_point_udf(min_days, max_cost_ratio)(F.col("history.mean")),
        )
        .select(*series_keys, "history", F.inline("stretches"))
        .select(
            *series_keys,
            days[start].alias("first_day"),
            days[start + day_count - 1].alias("last_day"),
            day_count,
            "level",
        )
    )


def _build_change_point_udf(
    min_days: int, max_cost_ratio: float
) -> Callable[[Column], Column]:
    """Build the segmentation UDF. Helpers are closures, so executors don't need this package."""

    def find_best_split(means: np.ndarray) -> int | None:
        size = len(means)
        if size < 2 * min_days or means.min() == means.max():
            return None
        deviations = means - means[0]
        deviations -= deviations.mean()
        splits = np.arange(min_days, size - min_days + 1)
        gains = (
            np.cumsum(deviations)[splits - 1] ** 2 * size / (splits * (size - splits))
        )
        cost = deviations @ deviations
        if cost - gains.max() >= max_cost_ratio * cost:
            return None
        first_best_idx = np.argmax(np.isclose(gains, gains.max(), rtol=1e-12, atol=0))
        return int(splits[first_best_idx])

    def find_intervals(means: np.ndarray) -> list[dict]:
        intervals, pending = [], [(0, len(means))]
        while pending:
            start, stop = pending.pop()
            if split := find_best_split(means[start:stop]):
                pending += [(start, start + split), (start + split, stop)]
            else:
                level = means[start:stop].mean()
                intervals.append(
                    {"start": start, "day_count": stop - start, "level": level}
                )
        return intervals

    @F.pandas_udf("array<struct<start:int,day_count:int,level:double>>")
    def split_series(histories: pd.Series) -> pd.Series:
        return histories.map(find_intervals)

    return split_series
