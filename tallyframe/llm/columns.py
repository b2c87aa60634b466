"""Helpers for reading text columns and adding result columns to DataFrames of any schema."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.columns import column


def text_of(name: str) -> Column:
    """Cast the column to a valid UTF-8 string, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(column(name).cast("string"), F.lit("")))


def with_fields(
    df: DataFrame,
    struct: Column,
    derive: Callable[[Column], dict[str, Column]] | None = None,
) -> DataFrame:
    """Add the fields of ``struct`` to ``df``, or the columns from ``derive(struct)`` if given.

    ``struct`` is evaluated once per row, in a temporary column with a non-conflicting name.
    """
    temp_name = "_" * (1 + max(map(len, df.columns), default=0))
    with_struct = df.withColumn(temp_name, struct)
    value = F.col(temp_name)
    if derive:
        return with_struct.withColumns(derive(value)).drop(temp_name)
    names = with_struct.schema[temp_name].dataType.names
    return with_struct.withColumns({name: value[name] for name in names}).drop(
        temp_name
    )
