"""Validate JSON lines against a declared schema, without type coercion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from tallyframe.errors import InvalidOption
from tallyframe.functions.columns import type_class
from tallyframe.functions.event_time import parse_time
from tallyframe.operators.json_lines import variant_type_class, with_json_fields

NOT_AN_OBJECT = "not_one_object"


def validate_records(df: DataFrame, line_column: str, schema: StructType) -> DataFrame:
    """Add a parsed ``record`` struct for valid lines and a rejection ``reason`` for invalid ones.

    Field names are case-sensitive, missing fields are null and undeclared fields are ignored.
    Integer fields accept in-range numbers with no fraction or exponent, other numeric fields accept
    any number, and ``timestamp_ntz`` fields accept valid UTC times as ``YYYY-MM-DD HH:MM:SS``. The
    reason is ``not_one_object`` or ``wrong_type:<first mismatched field>``.
    """
    raw_columns = {
        f"_raw_{i}": F.col("fields")[field.name] for i, field in enumerate(schema)
    }
    typed_columns = {
        f"_typed_{i}": _cast_variant(F.col(f"_raw_{i}"), field)
        for i, field in enumerate(schema)
    }
    reason = F.when(F.col("fields").isNull(), NOT_AN_OBJECT)
    for name, raw, typed in zip(schema.names, raw_columns, typed_columns):
        is_type_mismatch = (
            F.col(raw).isNotNull() & ~F.is_variant_null(raw) & F.col(typed).isNull()
        )
        reason = reason.when(is_type_mismatch, f"wrong_type:{name}")
    record = F.struct(
        *(F.col(typed).alias(name) for name, typed in zip(schema.names, typed_columns))
    )
    return (
        with_json_fields(df, line_column)
        .withColumns(raw_columns)
        .withColumns(typed_columns)
        .withColumn("reason", reason)
        .withColumn("record", F.when(F.col("reason").isNull(), record))
        .drop("fields", *raw_columns, *typed_columns)
    )


def _cast_variant(value: Column, field: StructField) -> Column:
    """Cast the variant ``value`` to the field's type, returning null on a type mismatch."""
    actual_type = variant_type_class(value)
    if isinstance(field.dataType, TimestampNTZType):
        text = value.try_cast("string")
        return F.when(
            (actual_type == "string") & text.like("____-__-__ __:__:__"),
            parse_time(text),
        )
    declared_type = type_class(field.dataType)
    if declared_type == "object":
        raise InvalidOption(
            "bad_columns", f"can't check JSON field {field.simpleString()}"
        )
    accepted_types = (
        ["integral", "fractional"] if declared_type == "fractional" else [declared_type]
    )
    return F.when(actual_type.isin(accepted_types), value.try_cast(field.dataType))
