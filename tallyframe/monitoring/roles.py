"""Infer the role of each column in a wide table from its profile."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.profiling import profile_groups
from tallyframe.operators.summary import summarize

SPARSE_NULL_PERCENT = 90
IDENTIFIER_DISTINCT_PERCENT = 90
MAX_CATEGORIES = 50


def classify_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Assign each column the first ``column_role`` that matches.

    * ``empty`` and ``constant``: no values, or one distinct value. Both checks are exact.
    * ``sparse``: nearly all null.
    * ``identifier``: integers or strings that are nearly all unique.
    * ``category``: cardinality low enough to segment by.
    * ``varied``: everything else.
    """
    summary_df = summarize(profile_groups(df, {}, columns, constancy=True))
    value_count = F.col("n_values")
    distinct_count = F.col("distinct_est")
    is_discrete = F.col("n_integral") + F.col("n_string") > 0
    role = (
        F.when(value_count == 0, "empty")
        .when(F.col("is_constant"), "constant")
        .when(F.col("null_count") * 100 > F.col("n") * SPARSE_NULL_PERCENT, "sparse")
        .when(
            is_discrete
            & (distinct_count * 100 >= value_count * IDENTIFIER_DISTINCT_PERCENT),
            "identifier",
        )
        .when(distinct_count <= MAX_CATEGORIES, "category")
        .otherwise("varied")
    )
    # An empty table has no profile, so start from the column names to report them all as empty.
    names_df = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(columns or df.columns))).alias("column_name")
    )
    count_cols = ["n", "null_count", "n_values"]
    return (
        names_df.join(summary_df, "column_name", "left")
        .fillna({**dict.fromkeys(count_cols, 0), "is_constant": False})
        .withColumn(
            "distinct_est", F.when(value_count == 0, 0).otherwise(distinct_count)
        )
        .withColumn("column_role", role)
        .select(
            "column_name",
            "n",
            "null_count",
            "is_constant",
            "distinct_est",
            "column_role",
        )
    )
