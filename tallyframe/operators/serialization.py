"""Serialize and deserialize profiles as self-contained binary payloads.

A payload is a single line of UTF-8 JSON with the profile's key fields and a ``columns`` array of
one object per row. Sketches are base64-encoded. NaN, infinities and microseconds are preserved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
# A sketch of long strings can exceed the parser's default maximum string length.
_PARSER_OPTIONS = {**_JSON_OPTIONS, "maxStringLen": str(2**31 - 1)}
_CORRUPT_RECORD_COLUMN = "_damage"


def serialize(
    df: DataFrame, keys: Sequence[str], *, routed_by: Sequence[str] = ()
) -> DataFrame:
    """Serialize each profile to one row with its ``keys`` and a self-contained binary ``payload``.

    A payload collects one row per column of the profiled table. The rows are sorted so the bytes
    don't depend on input order. The ``routed_by`` columns are additional grouping keys that are
    returned but excluded from the payload.
    """
    value_fields = [
        field for field in df.schema if field.name not in (*keys, *routed_by)
    ]
    encoded_cols = [
        (
            F.sort_array(F.map_entries(field.name)).alias(field.name)
            if isinstance(field.dataType, MapType)
            else F.col(field.name)
        )
        for field in value_fields
    ]
    document = F.struct(*keys, F.sort_array(F.collect_list("_row")).alias("columns"))
    return (
        df.select(*routed_by, *keys, F.struct(*encoded_cols).alias("_row"))
        .groupBy(*routed_by, *keys)
        .agg(F.to_json(document, _JSON_OPTIONS).cast("binary").alias("payload"))
    )


def deserialize(
    payloads_df: DataFrame, schema: StructType, keys: Sequence[str]
) -> DataFrame:
    """Deserialize the ``payload`` column into rows of ``schema``. A corrupt payload fails the run.

    Each row also gets ``profile_rows`` and ``payload_bytes``, the size of its source profile.
    """
    value_fields = [field for field in schema if field.name not in keys]
    decoded_cols = {key: F.col("_document")[key] for key in keys}
    for field in value_fields:
        value = F.col("_row")[field.name]
        is_map = isinstance(field.dataType, MapType)
        decoded_cols[field.name] = F.map_from_entries(value) if is_map else value
    document = _parsed(schema, keys, "FAILFAST")
    return (
        payloads_df.select(
            document.alias("_document"),
            F.length("payload").cast("bigint").alias("payload_bytes"),
        )
        .withColumn("profile_rows", F.array_size("_document.columns").cast("bigint"))
        # A plain explode would make Spark add a filter that parses every payload a second time.
        .withColumn("_row", F.explode_outer("_document.columns"))
        .select(
            *(decoded_cols[name].alias(name) for name in schema.names),
            "profile_rows",
            "payload_bytes",
        )
    )


def is_readable(schema: StructType, keys: Sequence[str]) -> Column:
    """Return a predicate that is true where ``deserialize`` can read a profile from ``payload``."""
    document = _parsed(schema, keys, "PERMISSIVE")
    # Wrap in an array so Spark can't prune the parse schema to just the two referenced fields.
    return F.exists(
        F.array(document),
        lambda x: x[_CORRUPT_RECORD_COLUMN].isNull() & x["columns"].isNotNull(),
    )


def _parsed(schema: StructType, keys: Sequence[str], mode: str) -> Column:
    row_fields = [
        StructField(x.name, _to_encoded_type(x.dataType))
        for x in schema
        if x.name not in keys
    ]
    document_schema = StructType([schema[key] for key in keys])
    document_schema.add("columns", ArrayType(StructType(row_fields))).add(
        _CORRUPT_RECORD_COLUMN, StringType()
    )
    options = {
        **_PARSER_OPTIONS,
        "mode": mode,
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }
    return F.from_json(F.col("payload").cast("string"), document_schema, options)


def _to_encoded_type(data_type: DataType) -> DataType:
    """Return the serialized type. Maps aren't orderable, so they become sorted entry arrays."""
    if not isinstance(data_type, MapType):
        return data_type
    entry_type = (
        StructType().add("key", data_type.keyType).add("value", data_type.valueType)
    )
    return ArrayType(entry_type)
