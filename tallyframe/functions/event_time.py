"""Convert timestamps, dates, epoch values and strings to UTC event times.

Every result is a ``timestamp_ntz`` in UTC, and no expression here depends on the session
time zone.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tallyframe.errors import InvalidOption
from tallyframe.functions.columns import column, finite_or_null, require_columns

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
NANOS_PER_UNIT = {"s": 10**9, "ms": 10**6, "us": 10**3, "ns": 1}

# Accepted format: a date, an optional time, and an optional time zone (only after a time).
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_CLOCK = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
_ZONE = r"Z| UTC|[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00)"
_TIMESTAMP_PATTERN = rf"\A{_DATE}(?:[ T]{_CLOCK}(?:{_ZONE})?)?\z"


def epoch_micros(instant: datetime) -> int:
    """Convert a naive UTC ``instant`` to microseconds since the Unix epoch."""
    return (instant - EPOCH) // MICROSECOND


def utc_literal(instant: date | str) -> Column:
    """Build a UTC timestamp literal from an ISO string, a date or a naive datetime."""
    return F.lit(str(instant)).cast("timestamp_ntz")


def from_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return utc_literal(EPOCH) + F.lit(MICROSECOND) * micros


def from_epoch(value: Column, unit: str = "ns") -> Column:
    """Convert an epoch integer to a timestamp floored to microseconds; null outside years 1-9999.

    Uses integer arithmetic because a double can't represent epoch nanoseconds exactly.
    """
    value = value.cast("bigint")
    if unit == "ns":
        floor_adjustment = (value % 1000 < 0).cast("bigint")
        return from_micros(
            F.call_function("div", value, F.lit(1000)) - floor_adjustment
        )
    micros_per_unit = _get_nanos_per_unit(unit) // 1000
    lower, upper = (
        epoch_micros(end) // micros_per_unit for end in (datetime.min, datetime.max)
    )
    return F.when(value.between(lower, upper), from_micros(value * micros_per_unit))


def parse_date(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD string, returning null for other formats and invalid dates."""
    return F.when(text.rlike(rf"\A{_DATE}\z"), text.try_cast("date"))


def parse_time(text: Column) -> Column:
    """Parse an ISO-like string as a UTC timestamp, returning null if it is malformed.

    Accepts ``YYYY-MM-DD``, optionally followed by a space or ``T`` and ``HH:MM:SS[.ffffff]``, and
    then by ``Z``, `` UTC`` or an offset. Surrounding spaces are trimmed; the zone defaults to UTC.
    """
    text = F.trim(text)
    sign = F.substring(text, -6, 1)
    minutes = F.substring(text, -5, 2).cast("int") * 60 + F.substring(text, -2, 2).cast(
        "int"
    )
    has_offset = (F.length(text) > len("YYYY-MM-DD")) & sign.isin("+", "-")
    offset_minutes = (
        F.when(~has_offset, 0).when(sign == "+", minutes).otherwise(-minutes)
    )
    local_ts = text.try_cast("timestamp_ntz")
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN),
        local_ts - F.lit(timedelta(minutes=1)) * offset_minutes,
    )


def parse_status(text: Column, parsed: Column) -> Column:
    """Return ``ok`` if parsing succeeded, ``missing`` for null or blank ``text``, else ``bad``."""
    return (
        F.when(parsed.isNotNull(), "ok")
        .when(F.trim(text) != "", "bad")
        .otherwise("missing")
    )


def event_time(
    rows: DataFrame, name: str, *, unit: str = "ns", strict: bool = True
) -> Column:
    """Convert column ``name`` to a UTC event time based on its data type.

    Numeric values are epoch times in ``unit``. Malformed strings fail the job if ``strict`` is set,
    and otherwise become null.
    """
    require_columns(rows, [name])
    value = column(name)
    data_type = rows.schema[name].dataType
    if isinstance(data_type, TimestampNTZType):
        return value
    if isinstance(data_type, TimestampType):
        return from_micros(F.unix_micros(value))
    if isinstance(data_type, DateType):
        return from_epoch(F.unix_date(value).cast("bigint") * 86400, "s")
    if isinstance(data_type, IntegralType):
        return from_epoch(value, unit)
    if isinstance(data_type, FractionalType):
        return from_epoch(
            F.rint(finite_or_null(value) * (_get_nanos_per_unit(unit) / 1000)).try_cast(
                "bigint"
            ),
            "us",
        )
    if isinstance(data_type, StringType):
        if not strict:
            return parse_time(value)
        parse_error = F.raise_error(
            F.concat(F.lit(f"unreadable time in column {name}: "), value)
        )
        return F.coalesce(parse_time(value), F.when(F.trim(value) != "", parse_error))
    raise InvalidOption(
        "bad_date_column",
        f"column {name!r} of type {data_type.simpleString()} holds no time",
    )


def is_in_time_range(
    rows: DataFrame,
    name: str,
    start: datetime,
    end: datetime,
    *,
    unit: str = "ns",
    strict: bool = True,
) -> Column:
    """Build a predicate for event times in ``[start, end)``. Both bounds are naive UTC.

    The bounds are converted to the column's data type to allow predicate pushdown.
    """
    value = event_time(rows, name, unit=unit, strict=strict)
    lower = utc_literal(start)
    upper = utc_literal(end)
    data_type = rows.schema[name].dataType
    if isinstance(data_type, TimestampType):
        value = column(name)
        lower, upper = (
            F.timestamp_micros(F.lit(epoch_micros(bound))) for bound in (start, end)
        )
    elif isinstance(data_type, DateType):
        value = column(name)
        lower, upper = (
            (bound - MICROSECOND).date() + timedelta(days=1) for bound in (start, end)
        )
    elif isinstance(data_type, IntegralType):
        value = column(name)
        lower, upper = (
            -(-epoch_micros(bound) * 1000 // _get_nanos_per_unit(unit))
            for bound in (start, end)
        )
    return (value >= lower) & (value < upper)


def _get_nanos_per_unit(unit: str) -> int:
    if unit not in NANOS_PER_UNIT:
        raise InvalidOption(
            "bad_unit", f"time unit {unit!r} is not one of {list(NANOS_PER_UNIT)}"
        )
    return NANOS_PER_UNIT[unit]
