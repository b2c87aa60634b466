"""Segmentations: ordered lists of columns used to group a period's rows into segments."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
    TimestampType,
)

from tallyframe.errors import InvalidOption, NullSegments
from tallyframe.functions.columns import column, require_columns
from tallyframe.functions.event_time import event_time

UNSEGMENTED = "__all__"

Segmentation = str | Sequence[str] | None


def segment_columns(segments: Segmentation) -> tuple[str, ...]:
    """Parse column names from a list or a comma-separated string, trimming names in the latter."""
    if segments is None:
        return ()
    names = (
        [name.strip() for name in segments.split(",")]
        if isinstance(segments, str)
        else segments
    )
    if "" in names or len(set(names)) < len(names):
        raise InvalidOption(
            "bad_segments", f"empty or repeated segment column in {segments!r}"
        )
    return tuple(names)


def segment_name(segments: Segmentation) -> str:
    """Return the name under which a segmentation's profiles are stored."""
    return ",".join(segment_columns(segments)) or UNSEGMENTED


def segment_value(df: DataFrame, name: str) -> Column:
    """Encode column ``name`` as a string, keeping distinct values distinct. NaN becomes null."""
    require_columns(df, [name])
    value = column(name)
    data_type = df.schema[name].dataType
    if isinstance(data_type, (FloatType, DoubleType)):
        value = F.when(value == 0, F.abs(value)).when(~F.isnan(value), value)
    elif isinstance(data_type, TimestampType):
        value = event_time(df, name)
    elif isinstance(data_type, BinaryType):
        value = F.hex(value)
    elif isinstance(data_type, (ArrayType, StructType, MapType)):
        value = F.to_json(value)
    return value.cast("string")


def segment_key(values: Sequence[Column]) -> Column:
    """Build the composite segment key as an array, since concatenated values could collide."""
    return F.array(*values).cast("array<string>")


def with_segment_key(df: DataFrame, segments: Segmentation) -> DataFrame:
    """Add ``segment_name`` and ``segment_values``, which assign each row to exactly one profile."""
    values = [segment_value(df, name) for name in segment_columns(segments)]
    return df.withColumns(
        {
            "segment_name": F.lit(segment_name(segments)),
            "segment_values": segment_key(values),
        }
    )


def fill_segments(df: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Fill nulls and NaNs in segment columns, as required for a multi-column segmentation."""
    require_columns(df, defaults)
    return df.withColumns(
        {
            name: F.when(segment_value(df, name).isNotNull(), column(name)).otherwise(
                F.lit(default).cast(df.schema[name].dataType)
            )
            for name, default in defaults.items()
        }
    )


def segment_null_report(df: DataFrame, segments: Segmentation) -> DataFrame:
    """Return ``column_name``, ``ordinal`` (1-based) and ``null_count`` for each segment column."""
    null_counts = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(ordinal).alias("ordinal"),
            F.count_if(segment_value(df, name).isNull()).alias("null_count"),
        )
        for ordinal, name in enumerate(segment_columns(segments), start=1)
    ]
    return df.agg(F.array(*null_counts).alias("counts")).select(F.inline("counts"))


def validate_segment_nulls(df: DataFrame, segments: Segmentation) -> None:
    """Raise ``NullSegments`` if any column of a multi-column segmentation contains a null.

    A single-column segmentation treats null as its own segment, so no data is scanned.
    """
    if len(segment_columns(segments)) > 1:
        report = segment_null_report(df, segments).collect()
        if any(row.null_count for row in report):
            raise NullSegments({row.column_name: row.null_count for row in report})
