"""Test event time parsing for every supported date column type."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest
from pyspark.errors import SparkRuntimeException

from tallyframe import InvalidOption, event_time, profile
from tallyframe.functions.event_time import is_in_time_range
from tallyframe.operators.event_times import null_time_audit, with_parsed_time
from tests.helpers import at, create_df, rows_by_key, records

VALID_TIMESTAMPS = {
    "2022-03-13": "2022-03-13 00:00",
    " 2022-03-13 02:30:00  ": "2022-03-13 02:30",
    "2022-03-13T02:30:00.5Z": "2022-03-13 02:30:00.500",
    "2022-03-13 02:30:00.123456 UTC": "2022-03-13 02:30:00.123456",
    "2022-03-13T02:30:00+05:30": "2022-03-12 21:00",
    "2022-03-13T02:30:00-00:45": "2022-03-13 03:15",
    "2022-03-13 23:59:59-18:00": "2022-03-14 17:59:59",
    "2024-02-29": "2024-02-29 00:00",
    "1582-10-10 00:00:00": "1582-10-10 00:00",
    "0001-01-01": "0001-01-01 00:00",
}
# Synthetic data: each value violates the timestamp format in one way.
INVALID_TIMESTAMPS = [
    "2023-02-29",
    "0000-01-01",
    "2022-13-01",
    "2022-11-0",
    "13/31/2022",
    "2022-03-13Z",
    "2022-03-13 24:00:00",
    "2022-03-13 02:30:60",
    "2022-03-13 02:30",
    "2022-03-13t02:30:00",
    "2022-03-13 02:30:00.",
    "2022-03-13 02:30:00.1234567",
    "2022-03-13 02:30:00+18:01",
    "2022-03-13 02:30:00z",
    "2022-03-13\n",
    "\t2022-03-13",
    "٢٠٢٢-٠٣-١٣",
    "n/a",
    "today",
    "x-yy:zz more",
]


def parse_event_times(spark, values, data_type, **options):
    df = create_df(spark, [(value,) for value in values], f"t {data_type}")
    return [row[0] for row in df.select(event_time(df, "t", **options)).collect()]


def test_strings_are_parsed_or_flagged_as_bad_or_missing(spark):
    texts = [*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS, None, "", "  "]
    df = create_df(spark, [(text,) for text in texts], "t string").repartition(2)
    parsed = rows_by_key(with_parsed_time(df, "t", strict=False), "t")
    assert {text: (row.parsed_time, row.status) for text, row in parsed.items()} == {
        **{text: (at(timestamp), "ok") for text, timestamp in VALID_TIMESTAMPS.items()},
        **dict.fromkeys(INVALID_TIMESTAMPS, (None, "bad")),
        **dict.fromkeys([None, "", "  "], (None, "missing")),
    }


def test_malformed_timestamps_raise_but_missing_values_are_null(spark):
    assert parse_event_times(spark, ["2022-01-02", " ", None], "string") == [
        at("2022-01-02"),
        None,
        None,
    ]
    with pytest.raises(SparkRuntimeException, match="unreadable time in column t: n/a"):
        profile(
            create_df(spark, [("2022-01-02",), ("n/a",)], "t string"), "t"
        ).collect()


def test_epoch_nanoseconds_floor_to_exact_microseconds(spark):
    assert parse_event_times(
        spark, [1668635313612604999, -1, -1000, -(2**63)], "bigint"
    ) == [
        at("2022-11-16 21:48:33.612604"),
        at("1969-12-31 23:59:59.999999"),
        at("1969-12-31 23:59:59.999999"),
        at("1677-09-21 00:12:43.145224"),
    ]


def test_out_of_range_epoch_seconds_are_null(spark):
    seconds = [-62135596801, -62135596800, 253402300799, 253402300800, 2**63 - 1]
    expected = [None, datetime.min, at("9999-12-31 23:59:59"), None, None]
    assert parse_event_times(spark, seconds, "bigint", unit="s") == expected
    parsed_doubles = parse_event_times(
        spark, [1.5, float("nan"), 1e300], "double", unit="s"
    )
    assert parsed_doubles == [at("1970-01-01 00:00:01.5"), None, None]


def test_timestamps_and_dates_ignore_session_time_zone(spark):
    timestamp = datetime(2022, 11, 6, 6, 30, tzinfo=timezone.utc)
    assert parse_event_times(spark, [timestamp], "timestamp") == [
        at("2022-11-06 06:30")
    ]
    assert parse_event_times(spark, [date(2022, 11, 6)], "date") == [at("2022-11-06")]


def test_rejects_invalid_date_columns_and_units(posts):
    for name, options in [("missing", {}), ("dead", {}), ("id", {"unit": "days"})]:
        with pytest.raises(InvalidOption):
            event_time(posts, name, **options)


@pytest.mark.parametrize("name", ["naive", "instant", "day", "millis"])
def test_time_range_predicate_is_pushed_down(spark, posts, tmp_path, name):
    posts.selectExpr(
        "id",
        "ts AS naive",
        "to_timestamp(string(ts) || 'Z') AS instant",
        "date(ts) AS day",
        "unix_millis(instant) AS millis",
    ).write.parquet(f"{tmp_path}/posts")
    df = spark.read.parquet(f"{tmp_path}/posts")
    filtered_df = df.filter(
        is_in_time_range(df, name, at("2022-11-01"), at("2022-11-02"), unit="ms")
    )
    assert sorted(row.id for row in filtered_df.collect()) == [2, 3, 4, 5, 6]
    assert (
        f"GreaterThanOrEqual({name},"
        in filtered_df._jdf.queryExecution().executedPlan().toString()
    )


def test_audit_counts_kept_and_dropped_rows(posts):
    counts = {"date_column": "ts", "total_rows": 9, "kept_rows": 8, "dropped_rows": 1}
    assert records(null_time_audit(posts, ["ts"])) == [
        {**counts, "dropped_share": 1 / 9}
    ]
    assert null_time_audit(posts.limit(0), ["ts"]).first().dropped_share is None
