"""Validate profiles against threshold rules defined by dataset owners.

A rule has a ``rule_id``, the ``org_id``, ``dataset_id`` and ``column_name`` it applies to, a
``metric``, and an inclusive ``low_bound`` and ``high_bound``, where null or NaN means unbounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.columns import get_columns_by_type_class

DATASET_KEYS = ("org_id", "dataset_id")

# Supported rule metrics, as SQL expressions over profile state columns.
METRICS = {
    "null_fraction": "null_count / n",
    "min": "min_value",
    "max": "max_value",
    "mean": "mean",
}


def get_monitored_columns(df: DataFrame, rules_df: DataFrame) -> list[str]:
    """Return the numeric columns of ``df`` that are referenced by a rule.

    Falls back to the first numeric column, so the dataset's periods can still be determined.
    """
    numeric_cols = get_columns_by_type_class(df, "integral", "fractional")
    referenced_df = (
        rules_df.filter(F.col("column_name").isin(numeric_cols))
        .select("column_name")
        .distinct()
    )
    return (
        sorted(row.column_name for row in referenced_df.collect()) or numeric_cols[:1]
    )


def check_rules(
    profiles_df: DataFrame, rules_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Evaluate each rule for every period of its dataset, given profiles of numeric ``columns``.

    ``status`` is ``unknown`` if the rule references an unlisted column or unsupported metric,
    ``no_data`` if the metric is null, and otherwise ``fail`` or ``pass``. For failures, ``breach``
    is ``low`` or ``high``.
    """
    is_known = F.col("column_name").isin(*columns) & F.col("metric").isin(*METRICS)
    # Give unknown rules a placeholder join key so they are still reported for every period.
    keyed_rules_df = rules_df.withColumn("is_known", is_known).withColumn(
        "column_name",
        F.when(F.col("is_known"), F.col("column_name")).otherwise(columns[0]),
    )
    metric_value = F.coalesce(
        *(F.when(F.col("metric") == name, F.expr(sql)) for name, sql in METRICS.items())
    )
    observed = F.col("observed")
    low, high = (F.nanvl(bound, F.lit(None)) for bound in ("low_bound", "high_bound"))
    status = (
        F.when(~F.col("is_known"), "unknown")
        .when(observed.isNull(), "no_data")
        .when(F.col("breach").isNotNull(), "fail")
        .otherwise("pass")
    )
    return (
        profiles_df.join(keyed_rules_df, [*DATASET_KEYS, "column_name"])
        .withColumn("observed", F.when(F.col("is_known"), metric_value))
        .withColumn(
            "breach", F.when(observed < low, "low").when(observed > high, "high")
        )
        .select("rule_id", "period", "n", "observed", status.alias("status"), "breach")
    )
