"""Detect schema changes: added columns, removed columns and type changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.columns import TYPE_CLASSES
from tallyframe.operators.joins import join_on_keys


def detect_schema_changes(
    profiles_df: DataFrame, dataset_keys: Sequence[str]
) -> DataFrame:
    """Compare each period's schema, across all segments, with the dataset's previous profiled period.

    Returns one row per change. ``change_kind`` is ``added``, ``removed`` or ``retyped``.
    ``old_types`` and ``new_types`` list the observed type classes, or are null if the column is
    absent. An all-null column has no types and is not reported as retyped.
    """
    type_classes = sorted(
        name for name in TYPE_CLASSES if f"n_{name}" in profiles_df.columns
    )
    observed_types = (F.when(F.max(f"n_{name}") > 0, name) for name in type_classes)
    column_types_df = profiles_df.groupBy(*dataset_keys, "period", "column_name").agg(
        F.concat_ws(",", *observed_types).alias("types")
    )
    dataset_window = Window.partitionBy(*dataset_keys).orderBy("period")
    adjacent_periods_df = (
        profiles_df.select(*dataset_keys, "period")
        .distinct()
        .withColumn("previous", F.lag("period").over(dataset_window))
        .withColumn("following", F.lead("period").over(dataset_window))
    )
    column_window = Window.partitionBy(*dataset_keys, "column_name").orderBy("period")
    in_previous_period = F.lag("period").over(column_window) == F.col("previous")
    history_df = join_on_keys(
        column_types_df, adjacent_periods_df, [*dataset_keys, "period"]
    ).withColumns(
        {
            "before": F.when(in_previous_period, F.lag("types").over(column_window)),
            "stays": F.lead("period")
            .over(column_window)
            .eqNullSafe(F.col("following")),
        }
    )
    types = F.col("types")
    previous_types = F.col("before")
    change_kind = F.when(
        F.col("previous").isNotNull() & previous_types.isNull(), "added"
    ).when(
        (previous_types != types) & (previous_types != "") & (types != ""), "retyped"
    )
    changes = F.array(
        _build_change_struct("period", change_kind, previous_types, types),
        _build_change_struct(
            "following", F.when(~F.col("stays"), "removed"), types, F.lit(None)
        ),
    )
    return history_df.select(*dataset_keys, F.inline(changes)).filter(
        F.col("change_kind").isNotNull()
    )


def _build_change_struct(
    period_column: str, change_kind: Column, old_types: Column, new_types: Column
) -> Column:
    return F.struct(
        F.col(period_column).alias("period"),
        "column_name",
        change_kind.alias("change_kind"),
        old_types.alias("old_types"),
        new_types.alias("new_types"),
    )
