"""Completeness checks: missing days, late-arriving rows and source-to-target reconciliation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.event_time import event_time
from tallyframe.functions.periods import time_bucket
from tallyframe.operators.state import key_columns

# Measures to reconcile, mapping each name in the report to its profile state column.
_MEASURES = {"n": "n", "nulls": "null_count", "min": "int_min", "max": "int_max"}


def missing_days(daily_df: DataFrame, feed_keys: Sequence[str]) -> DataFrame:
    """Find each gap of consecutive days on which a feed has no data.

    A feed is expected to have data from its own first day through the latest day of any feed. A gap
    that extends to that day is flagged ``still_open``, meaning the feed has stopped.
    """
    days_df = daily_df.select(
        *feed_keys, F.col("period").cast("date").alias("day")
    ).distinct()
    latest_day = days_df.agg(F.max("day")).scalar()
    next_day = F.lead("day").over(Window.partitionBy(*feed_keys).orderBy("day"))
    return (
        days_df.withColumn("following", next_day)
        .select(
            *feed_keys,
            F.date_add("day", 1).alias("gap_start"),
            F.coalesce(F.date_sub("following", 1), latest_day).alias("gap_end"),
            F.col("following").isNull().alias("still_open"),
        )
        .withColumn("missing_days", F.datediff("gap_end", "gap_start") + 1)
        .filter(F.col("missing_days") > 0)
        .select(*feed_keys, "gap_start", "gap_end", "missing_days", "still_open")
    )


def completeness_by_offset(
    df: DataFrame, date_column: str, arrival_column: str, max_days: int = 7
) -> DataFrame:
    """Compute the fraction of each day's rows available at day offsets -1 to ``-max_days``.

    A daily job with offset -k runs exactly k days after the start of the day and reads only the
    rows that have arrived by then.
    """
    day = time_bucket(event_time(df, date_column), "D")
    delays_df = df.select(
        day.alias("period"), (event_time(df, arrival_column) - day).alias("wait")
    )
    arrival_counts = [
        F.count_if(F.col("wait") <= timedelta(days=k)) for k in range(1, max_days + 1)
    ]
    return (
        delays_df.filter(F.col("period").isNotNull())
        .groupBy("period")
        .agg(F.count("*").alias("n"), F.array(*arrival_counts).alias("seen"))
        .select("period", "n", F.posexplode("seen").alias("at", "seen_rows"))
        .select(
            "period",
            (-1 - F.col("at")).alias("day_offset"),
            "n",
            "seen_rows",
            (F.col("seen_rows") / F.col("n")).alias("seen_share"),
        )
    )


def reconcile(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Compare profiles of a table and its copy on row count, null count and integer min/max per key.

    A missing profile counts as zero rows and zero nulls. ``agrees`` is true if all measures match.
    """
    keys = key_columns(source_df)
    combined_df = source_df.select(
        *keys, *_MEASURES.values(), F.lit("source").alias("side")
    ).union(target_df.select(*keys, *_MEASURES.values(), F.lit("copy")))
    comparison_df = combined_df.groupBy(*keys).agg(
        *(
            F.max(F.when(F.col("side") == side, F.col(state_column))).alias(
                f"{side}_{measure}"
            )
            for measure, state_column in _MEASURES.items()
            for side in ("source", "copy")
        )
    )
    all_match = F.lit(True)
    for measure in _MEASURES:
        all_match &= F.col(f"source_{measure}").eqNullSafe(F.col(f"copy_{measure}"))
    count_cols = ["source_n", "copy_n", "source_nulls", "copy_nulls"]
    min_max_cols = ["source_min", "source_max", "copy_min", "copy_max"]
    return comparison_df.fillna(0, count_cols).select(
        *keys, *count_cols, *min_max_cols, all_match.alias("agrees")
    )
