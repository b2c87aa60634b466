"""Validate a table of run requests before starting any of them.

A request is a row with a ``request_id``, a ``submitted_at`` and the string options accepted by
``job_from_options``. An option is considered unset only if it is null.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from datetime import date, datetime, time, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.columns import any_of, constant, string_map_literal
from tallyframe.functions.event_time import event_time, parse_date, is_in_time_range
from tallyframe.operators.segments import UNSEGMENTED
from tallyframe.plans.options import (
    DEFAULTS,
    INPUT_MODES,
    OFFSET_PATTERN,
    REQUIRED_OPTIONS,
)
from tallyframe.sources.selectors import zone_names
from tallyframe.sources.warehouse import Warehouse

ACCEPTED = "ok"

# A fully qualified table name: catalog.schema.table or catalog:schema.table.
TABLE_PATTERN = r"[^.]+[.:][^.]+[.][^.]+"

# IANA time zones missing from the JVM, mapped to their equivalents.
_JVM_ZONE_ALIASES = {"Factory": "UTC", "ROC": "Asia/Taipei"}


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add the ``verdict`` (``ok`` or the first rejection reason) and ``segment_name`` columns."""
    mode = F.col("input_mode")
    today = F.col("today_override")
    is_offset_mode = mode == "OFFSET"
    segments = F.transform(
        F.split("segment_columns", ","),
        lambda name: F.regexp_replace(name, r"(?U)\A\s+|\s+\z", ""),
    )
    rejection_rules = [
        ("missing_option", F.exists(F.array(*REQUIRED_OPTIONS), F.isnull)),
        ("unknown_mode", ~mode.isin(*INPUT_MODES)),
        ("missing_sql", (mode == "SQL") & F.isnull("input_sql")),
        ("bad_table", (mode == "TABLE") & ~_matches("input_table", TABLE_PATTERN)),
        ("missing_offset", is_offset_mode & F.isnull("input_offset")),
        ("bad_table", is_offset_mode & ~_matches("offset_table", TABLE_PATTERN)),
        ("unknown_zone", is_offset_mode & ~_has_known_zone()),
        ("not_daily", is_offset_mode & (_option_or_default("frequency") != "D")),
        ("bad_today", is_offset_mode & today.isNotNull() & parse_date(today).isNull()),
        ("bad_offset", is_offset_mode & ~_matches("input_offset", OFFSET_PATTERN)),
        (
            "bad_segments",
            F.array_contains(segments, "") | (F.array_distinct(segments) != segments),
        ),
    ]
    verdict = F.coalesce(
        *(F.when(condition, reason) for reason, condition in rejection_rules),
        F.lit(ACCEPTED),
    )
    segment_name = F.coalesce(F.array_join(segments, ","), F.lit(UNSEGMENTED))
    return requests.withColumn("verdict", verdict).withColumn(
        "segment_name", F.when(F.col("verdict") == ACCEPTED, segment_name)
    )


def resolve_target_days(requests: DataFrame) -> DataFrame:
    """Return offset requests with a ``target_day`` column, dropping those that can't be resolved.

    Uses the same rules as ``DaySource``. Without an override, today is the submission date.
    """
    override = F.col("today_override")
    submitted_date = event_time(requests, "submitted_at").cast("date")
    today = F.when(override.isNull(), submitted_date).otherwise(parse_date(override))
    zone = F.when(_has_known_zone(), _option_or_default("offset_timezone"))
    zone = F.coalesce(string_map_literal(_JVM_ZONE_ALIASES)[zone], zone)
    base_date = F.convert_timezone(
        F.lit("UTC"), zone, today.cast("timestamp_ntz")
    ).cast("date")
    offset = F.when(
        _matches("input_offset", r"[+-]?[0-9]{1,4}"), F.col("input_offset").cast("int")
    )
    return (
        requests.filter(F.col("input_mode") == "OFFSET")
        .withColumn("target_day", F.date_add(base_date, offset))
        .dropna(subset="target_day")
    )


def count_target_rows(
    requests: DataFrame, warehouse: Warehouse, date_columns: Mapping[str, str]
) -> DataFrame:
    """Add ``row_count``, the number of rows that each resolved request would read.

    ``date_columns`` maps known tables to their date columns; other requests get null. Each table
    is scanned once, however many requests reference it, and filtered to the requested days.
    """
    is_known = string_map_literal(date_columns)[F.col("_table")] == F.col("date_column")
    requests = requests.withColumn("_table", F.substring_index("offset_table", ".", -1))
    # Safe to collect: distinct days are bounded by the supported date range, which covers all rows.
    eligible = requests.filter(is_known).filter(
        "target_day BETWEEN '0001-01-01' AND '9999-12-30'"
    )
    days_by_table = dict(
        eligible.groupBy("_table").agg(F.collect_set("target_day")).collect()
    )

    def count_by_day(table: str, date_column: str) -> DataFrame:
        df = warehouse.table(table)
        predicates = [
            is_in_time_range(df, date_column, *bounds)
            for bounds in _contiguous_time_ranges(days_by_table.get(table, ()))
        ]
        df = df.filter(any_of(predicates))
        day = event_time(df, date_column).cast("date").alias("target_day")
        return df.groupBy(day).count().withColumn("_table", F.lit(table))

    counts = reduce(
        DataFrame.unionByName, (count_by_day(*pair) for pair in date_columns.items())
    )
    return (
        requests.join(counts, ["_table", "target_day"], "left")
        .withColumn("row_count", F.when(is_known, F.coalesce("count", F.lit(0))))
        .drop("_table", "count")
    )


def _contiguous_time_ranges(
    days: Iterable[date],
) -> Iterator[tuple[datetime, datetime]]:
    """Merge consecutive ``days`` into half-open ``[start, end)`` time ranges."""
    starts = {datetime.combine(day, time()) for day in days}
    ends = {start + timedelta(days=1) for start in starts}
    return zip(sorted(starts - ends), sorted(ends - starts))


def _matches(option: str, pattern: str) -> Column:
    return F.coalesce(F.col(option).rlike(rf"\A(?:{pattern})\z"), F.lit(False))


def _option_or_default(option: str) -> Column:
    return F.coalesce(option, F.lit(DEFAULTS[option]))


def _has_known_zone() -> Column:
    known_zones = constant(sorted(zone_names()), "array<string>")
    return F.array_contains(known_zones, _option_or_default("offset_timezone"))
