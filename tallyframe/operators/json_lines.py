"""Strict, schemaless parsing of JSON Lines.

A line is valid if it is exactly one JSON object with no duplicate keys at any depth. Nothing is
coerced: ``"9"`` is a string, ``9`` is integral, and ``9.0`` and ``9e0`` are fractional.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.columns import TYPE_CLASSES, column, string_map_literal
from tallyframe.functions.event_time import event_time
from tallyframe.functions.large_json import reparse_rejected_json
from tallyframe.functions.periods import Frequency, time_bucket
from tallyframe.operators.joins import join_on_keys
from tallyframe.operators.state import TYPE_COUNTS

BAD_LINE = "bad"
EXPLICIT_NULL = "null"

# Type classes keyed by the first three letters of a variant value's type name.
_VARIANT_CLASSES = {
    "BIG": "integral",
    "STR": "string",
    "DEC": "fractional",
    "DOU": "fractional",
    "BOO": "boolean",
    "VOI": EXPLICIT_NULL,
    "OBJ": "object",
    "ARR": "object",
}

# Spark's parser stops after the first value, so each line is wrapped in an array ending with this
# unguessable sentinel key. Any trailing text then either fails the parse or displaces the sentinel.
_SENTINEL_KEY = f"k{secrets.token_hex(6)}"


def with_json_fields(lines: DataFrame, line_column: str) -> DataFrame:
    """Add ``fields``, a map from each line's keys to variant values, or null for an invalid line.

    If a line exceeds the limits of Spark's parser, its arrays and objects are returned empty.
    """
    parsed = F.col("_parsed")
    line = column(line_column)
    fields = F.try_variant_get(parsed, "$[0]", "map<string,variant>")
    fallback_fields = F.transform_values(
        "_rescued",
        lambda _, x: F.coalesce(x["string"].cast("variant"), F.parse_json(x["other"])),
    )
    return (
        lines.withColumn("_parsed", _parse_with_sentinel(line))
        .withColumn("_rescued", reparse_rejected_json(line, ~_has_sentinel(parsed)))
        .withColumn(
            "fields", F.when(_has_sentinel(parsed), fields).otherwise(fallback_fields)
        )
        .drop("_parsed", "_rescued")
    )


def is_bad_line(line: Column) -> Column:
    """Check whether ``with_json_fields`` returns null for a line, without building its fields."""
    is_rejected = ~(_has_sentinel(_parse_with_sentinel(line)) & line.rlike(r"\A\s*\{"))
    return is_rejected & reparse_rejected_json(line, is_rejected).isNull()


def _parse_with_sentinel(line: Column) -> Column:
    return F.try_parse_json(
        F.concat(F.lit("["), line, F.lit(f',{{"{_SENTINEL_KEY}":0}}]'))
    )


def _has_sentinel(parsed: Column) -> Column:
    return F.try_variant_get(parsed, f"$[1].{_SENTINEL_KEY}", "variant").isNotNull()


def variant_type_class(value: Column) -> Column:
    """Return a variant value's type class, or ``null``. Integers beyond 64 bits are fractional."""
    return string_map_literal(_VARIANT_CLASSES)[
        F.substring(F.schema_of_variant(value), 1, 3)
    ]


def _with_typed_fields(lines: DataFrame, line_column: str) -> DataFrame:
    """Add ``fields`` for type inference only, truncating long integers so they stay integral."""
    line = column(line_column)
    string_or_digits = r'("(?:[^"\\]++|\\.)*+"?)|([0-9]{18})[0-9]+'
    truncated = F.when(
        line.rlike("[0-9]{19}"), F.regexp_replace(line, string_or_digits, "$1$2")
    )
    return with_json_fields(
        lines.withColumn("_line", truncated.otherwise(line)), "_line"
    )


def discover_json_types(
    lines: DataFrame, line_column: str, time_column: str
) -> DataFrame:
    """Return the line count ``n``, ``first_seen`` and ``last_seen`` per key and ``type_class``.

    The key is in ``column_name``. Invalid lines are counted under a null name and the class
    ``bad``. Supports batch and streaming input.
    """
    time = event_time(lines, time_column)
    # An invalid line produces one entry with a null value; an empty object produces no entries.
    invalid_entry = F.create_map(F.lit(""), F.lit(None).cast("variant"))
    entries = _with_typed_fields(lines, line_column).select(
        time.alias("time"), F.explode(F.coalesce("fields", invalid_entry))
    )
    return entries.groupBy(
        F.when(F.col("value").isNotNull(), F.col("key")).alias("column_name"),
        F.coalesce(variant_type_class(F.col("value")), F.lit(BAD_LINE)).alias(
            "type_class"
        ),
    ).agg(
        F.count("*").alias("n"),
        F.min("time").alias("first_seen"),
        F.max("time").alias("last_seen"),
    )


def profile_json_types(
    lines: DataFrame, line_column: str, time_column: str, freq: str | Frequency = "D"
) -> DataFrame:
    """Compute mergeable type counts per period for every key in that period's valid lines.

    ``n`` counts the period's valid lines; ``null_count`` counts those where the key is absent or
    null.
    """
    time = event_time(lines, time_column)
    # Append a null entry to each valid line, so that counting those entries gives the line count.
    entries_with_marker = F.array_append(F.map_entries("fields"), F.lit(None))
    entry_counts = (
        _with_typed_fields(lines.filter(time.isNotNull()), line_column)
        .select(time_bucket(time, freq).alias("period"), "fields")
        .select("period", F.inline(entries_with_marker))
        .groupBy("period", "key", variant_type_class(F.col("value")).alias("found"))
        .count()
    )

    def count_entries(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    # Neither branch filters entry_counts, so both reuse one shuffle and lines are parsed once.
    totals = entry_counts.groupBy("period").agg(
        count_entries(F.col("key").isNull()).alias("n")
    )
    key_counts = entry_counts.groupBy("period", F.col("key").alias("column_name")).agg(
        F.count("found").alias("classes"),
        *(
            count_entries(F.col("found") == name).alias(f"n_{name}")
            for name in TYPE_CLASSES
        ),
    )
    null_count = F.col("n") - sum(F.col(name) for name in TYPE_COUNTS)
    return join_on_keys(
        key_counts.filter(F.col("classes") > 0), totals, ["period"]
    ).select("period", "column_name", "n", null_count.alias("null_count"), *TYPE_COUNTS)
