"""Queries that parse event times from each supported column type and audit null event times."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.event_time import event_time
from tallyframe.operators.event_times import (
    drop_null_time,
    null_time_audit,
    period_coverage,
    with_parsed_time,
)
from tallyframe.queries.reporting import load
from tallyframe.queries.sql_parts import union_sql

AUDITED_COLUMNS = {
    "forum_posts": ["posted_at"],
    "forum_comments": ["time_ts"],
    "ledger_transactions": ["block_timestamp", "fake_time_2"],
    "model_inferences": ["event_time"],
    "feature_snapshots": ["taken_at"],
}

_SENT_TIME_SQL = "make_timestamp(sent_ns // 1000 - (sent_ns % 1000 < 0)::INT)"


def normalized_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return each request's timestamp, epoch nanoseconds and date with their UTC equivalents."""
    requests = load(spark, folder, "model_inferences")
    date_columns = ("event_time", "sent_ns", "signup_date")
    utc_times = (
        event_time(requests, name).alias(f"{name}_utc") for name in date_columns
    )
    return requests.select("inference_id", *date_columns, *utc_times)


NORMALIZED_TIMES_SQL = f"""
SELECT inference_id, event_time, sent_ns, signup_date, event_time AS event_time_utc,
       {_SENT_TIME_SQL} AS sent_ns_utc, signup_date::TIMESTAMP AS signup_date_utc
FROM model_inferences"""


def parsed_client_times(spark: SparkSession, folder: str) -> DataFrame:
    """Parse client timestamps to UTC, flagging malformed values instead of failing."""
    parsed = with_parsed_time(
        load(spark, folder, "model_inferences"), "client_time", strict=False
    )
    return parsed.select("inference_id", "client_time", "parsed_time", "status")


PARSED_CLIENT_TIMES_SQL = r"""
SELECT inference_id, client_time,
       CASE WHEN abs(ahead) <= 18 * 60 THEN try_cast(p.day || ' ' || coalesce(nullif(p.clock, ''),
           '00:00:00') AS TIMESTAMP) - to_minutes(ahead) END AS parsed_time,
       CASE WHEN parsed_time IS NOT NULL THEN 'ok' WHEN trim(client_time) <> '' THEN 'bad'
            ELSE 'missing' END AS status
FROM (
    SELECT *, coalesce(try_cast(p.sign || p.h AS INT) * 60 + try_cast(p.sign || p.m AS INT), 0)
               AS ahead
    FROM (
        SELECT *, regexp_extract(trim(client_time), '^(\d{4}-\d\d-\d\d)'
            || '(?:[ T]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
            || '(?:Z| UTC|([+-])(\d\d):([0-5]\d))?)?$', ['day', 'clock', 'sign', 'h', 'm']) AS p
        FROM model_inferences
    )
)"""


def daily_counts_by_date_column(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows per day for columns of epoch nanoseconds, epoch seconds and dates."""
    requests = load(spark, folder, "model_inferences")
    posts = load(spark, folder, "forum_posts")
    request_times = {
        name: event_time(requests, name) for name in ("sent_ns", "signup_date")
    }
    post_times = {"unix_time": event_time(posts, "unix_time", unit="s")}
    return period_coverage(requests, request_times).union(
        period_coverage(posts, post_times)
    )


DAYS_FROM_NUMBERS_SQL = f"""
SELECT date_column, t::DATE::TIMESTAMP AS period, count(*) AS n, min(t) AS first_time,
       max(t) AS last_time
FROM (
    SELECT 'sent_ns' AS date_column, {_SENT_TIME_SQL} AS t FROM model_inferences
    UNION ALL
    SELECT 'signup_date', CASE WHEN year(signup_date) BETWEEN 1 AND 9999 THEN signup_date END
    FROM model_inferences
    UNION ALL
    SELECT 'unix_time', CASE WHEN unix_time BETWEEN -62135596800 AND 253402300799
                             THEN make_timestamp(unix_time * 1000000) END
    FROM forum_posts
)
GROUP BY ALL"""


def comments_with_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return the comments eligible for profiling: those with a non-null event time."""
    return drop_null_time(load(spark, folder, "forum_comments"), "time_ts")


TIMED_COMMENTS_SQL = "SELECT * FROM forum_comments WHERE time_ts IS NOT NULL"


def rows_without_time(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows excluded from profiling due to a null event time, per table and date column."""
    audits = (
        null_time_audit(load(spark, folder, table), date_columns).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table, date_columns in AUDITED_COLUMNS.items()
    )
    return reduce(DataFrame.union, audits)


ROWS_WITHOUT_TIME_SQL = union_sql(
    *(
        f"""SELECT '{table}' AS table_name, '{name}' AS date_column, count(*) AS total_rows,
                   count({name}) AS kept_rows, total_rows - kept_rows AS dropped_rows,
                   dropped_rows / nullif(total_rows, 0) AS dropped_share
            FROM {table}"""
        for table, date_columns in AUDITED_COLUMNS.items()
        for name in date_columns
    )
)
