"""Small helpers for naming, comparing and classifying columns."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    CharType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    VarcharType,
)

from tallyframe.errors import InvalidOption

TYPE_CLASSES = ("integral", "fractional", "boolean", "string", "object")


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier so dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with exactly this ``name``."""
    return F.col(quoted(name))


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``InvalidOption`` if any column is missing from ``df``. Reads only the schema."""
    available = df.columns
    missing = [name for name in names if name not in available]
    if missing:
        raise InvalidOption(
            "unknown_column", f"unknown columns {missing}; the source has {available}"
        )


def type_class(data_type: DataType) -> str:
    """Map a Spark data type to one of ``TYPE_CLASSES``."""
    if isinstance(data_type, IntegralType):
        return "integral"
    if isinstance(data_type, FractionalType):
        return "fractional"
    if isinstance(data_type, BooleanType):
        return "boolean"
    if isinstance(data_type, (StringType, CharType, VarcharType)):
        return "string"
    return "object"


def get_columns_by_type_class(df: DataFrame, *type_classes: str) -> list[str]:
    """Return the names of columns whose data type belongs to one of ``type_classes``."""
    return [
        field.name for field in df.schema if type_class(field.dataType) in type_classes
    ]


def is_finite(col: Column) -> Column:
    """Return false for NaN and +/-infinity, and null for null. Spark orders NaN above infinity."""
    return F.abs(col) < float("inf")


def finite_or_null(col: Column) -> Column:
    """Cast ``col`` to double, replacing NaN and +/-infinity with null."""
    col = col.cast("double")
    return F.when(is_finite(col), col)


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine ``conditions`` with OR, using a balanced tree to stay shallow even with thousands."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    mid = len(conditions) // 2
    return any_of(conditions[:mid]) | any_of(conditions[mid:])


def unpivot_values(values: Mapping[str, Column], name: str, value_name: str) -> Column:
    """Unpivot ``values`` into rows with key column ``name`` and value column ``value_name``."""
    pairs = (
        F.struct(F.lit(key).alias(name), col.alias(value_name))
        for key, col in values.items()
    )
    return F.inline(F.array(*pairs))


def constant(value: object, ddl: str) -> Column:
    """Build a nested literal of type ``ddl``, sent to Spark in one call regardless of size."""
    return F.from_json(F.lit(json.dumps(value)), ddl)


def string_map_literal(entries: Mapping[str, str]) -> Column:
    """Build a ``map<string,string>`` literal."""
    return constant(dict(entries), "map<string,string>")


def double_array_sql(values: Iterable[float]) -> str:
    """Return SQL for an array literal of finite doubles."""
    return "array(" + ", ".join(f"{float(value)!r}D" for value in values) + ")"


def named(expressions: Mapping[str, str]) -> list[Column]:
    """Build aliased columns from a mapping of output names to SQL expressions."""
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def window_clause(partition_by: Iterable[str], frame: str = "") -> str:
    """Build an ``OVER`` clause. ``frame`` specifies the optional ordering and frame bounds."""
    return f"OVER (PARTITION BY {', '.join(map(quoted, partition_by))} {frame})"
