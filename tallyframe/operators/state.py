"""Schema of a profile table.

A profile describes one group of rows and has one row per source column. Its *state* columns hold
mergeable statistics; every other column is part of the *key*. Operators infer the key from the
columns present, so dropping or rewriting a key column and merging rolls up to a coarser profile.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyframe.functions.columns import TYPE_CLASSES
from tallyframe.functions.moments import MOMENTS

TYPE_COUNTS = tuple(f"n_{name}" for name in TYPE_CLASSES)
COUNTS = (
    "n",
    "null_count",
    "nan_count",
    "inf_count",
    "true_count",
    *TYPE_COUNTS,
    "n_finite",
)
SKETCHES = ("kll", "hll", "frequent")

# Sample size of the moments, for summaries where it can differ from n_finite.
POOLED_COUNT = "n_pooled"
# Floating-point rounding error of a merged mean, for summaries that are merged many times.
MEAN_RESIDUAL = "mean_residue"

STATISTIC_TYPES = {
    **dict.fromkeys(COUNTS, "bigint"),
    **dict.fromkeys(MOMENTS, "double"),
    "int_min": "bigint",
    "int_max": "bigint",
    "kll": "binary",
    "hll": "binary",
    "frequent": (
        "struct<sketch:binary,maxItemsTracked:int,itemDataType:string,itemDataTypeDDL:string>"
    ),
}
STATE_TYPES = {**STATISTIC_TYPES, "metadata": "map<string,string>"}


def key_columns(profiles_df: DataFrame, *, without: Sequence[str] = ()) -> list[str]:
    """Return the columns that identify a row of ``profiles_df``, excluding those in ``without``."""
    excluded = {*STATE_TYPES, POOLED_COUNT, MEAN_RESIDUAL, *without}
    return [name for name in profiles_df.columns if name not in excluded]


def series_columns(profiles_df: DataFrame) -> list[str]:
    """Return the key columns except ``period``, which identify one source column's time series."""
    return key_columns(profiles_df, without=("period",))


def moment_weight_column(profiles_df: DataFrame) -> str:
    """Return the name of the column holding the sample size of each row's moments."""
    return POOLED_COUNT if POOLED_COUNT in profiles_df.columns else "n_finite"
