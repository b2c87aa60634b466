"""Forecast daily row counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.periods import day_number


def forecast_volumes(
    daily_df: DataFrame, series_keys: Sequence[str], horizon: int = 7
) -> DataFrame:
    """Forecast ``expected_rows`` for the ``horizon`` days after each series' last ``period``.

    Fits ``n = weekday intercept + slope * day`` by least squares, given one row per series and day.
    With an intercept per weekday, the shared slope is the pooled within-weekday slope, so the fit
    needs only two aggregations. The forecast is null for weekdays absent from a series' history.
    """
    day = day_number(F.col("period"))
    weekday_stats_df = daily_df.groupBy(
        *series_keys, F.pmod(day, 7).alias("weekday")
    ).agg(
        F.count("*").alias("days"),
        F.max(day).alias("last_day"),
        F.regr_sxx("n", day).alias("sxx"),
        F.regr_sxy("n", day).alias("sxy"),
        F.struct(F.avg(day).alias("day"), F.avg("n").alias("n")).alias("centre"),
    )
    models_df = weekday_stats_df.groupBy(*series_keys).agg(
        F.sum("days").alias("training_days"),
        F.max("last_day").alias("last_day"),
        F.coalesce(F.try_divide(F.sum("sxy"), F.sum("sxx")), F.lit(0.0)).alias("slope"),
        F.map_from_entries(F.collect_list(F.struct("weekday", "centre"))).alias(
            "centres"
        ),
    )
    forecast_day = F.explode(
        F.sequence(F.col("last_day") + 1, F.col("last_day") + horizon)
    )
    weekday_means = F.col("centres")[F.pmod("day", 7)]
    prediction = weekday_means["n"] + F.col("slope") * (
        F.col("day") - weekday_means["day"]
    )
    return models_df.withColumn("day", forecast_day).select(
        *series_keys,
        F.date_from_unix_date("day").cast("timestamp_ntz").alias("period"),
        "training_days",
        "slope",
        F.when(prediction < 0, 0.0).otherwise(prediction).alias("expected_rows"),
    )
