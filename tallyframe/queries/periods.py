"""Queries for row counts and profiles bucketed by each supported period type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.event_time import event_time
from tallyframe.functions.periods import frequency
from tallyframe.operators.event_times import period_coverage
from tallyframe.operators.fanout import profile_calendars, profile_frequencies
from tallyframe.operators.profiling import profile
from tallyframe.queries.reporting import exact_report, full_report, load
from tallyframe.queries.sql_parts import (
    EXACT_STATISTICS_SQL,
    cells_sql,
    period_sql,
    profile_sql,
    union_sql,
)

FIXED_WIDTHS = ("15min", "6H", "7H", "3D")
ANCHORED_CALENDARS = ("MS", "QS", "YS", "W-WED", "Q-JAN", "Y-JUN")
ACCOUNTING_CALENDARS = ("SM", "SMS", "BM", "BMS", "BQ", "BY")


def _posts_per_period(spark: SparkSession, folder: str, freq: str) -> DataFrame:
    posts = load(spark, folder, "forum_posts")
    coverage = period_coverage(
        posts, {"posted_at": event_time(posts, "posted_at")}, freq
    )
    return coverage.drop("date_column")


def _posts_per_period_sql(freq: str) -> str:
    return f"""
SELECT {period_sql("posted_at", freq)} AS period, count(*) AS n, min(posted_at) AS first_time,
       max(posted_at) AS last_time
FROM forum_posts GROUP BY ALL"""


def posts_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Count posts per hour, with the earliest and latest timestamp in each hour."""
    return _posts_per_period(spark, folder, "H")


def posts_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Count posts per UTC day."""
    return _posts_per_period(spark, folder, "D")


def posts_per_business_day(spark: SparkSession, folder: str) -> DataFrame:
    """Count posts per business day, assigning weekend posts to the preceding Friday."""
    return _posts_per_period(spark, folder, "B")


def posts_per_week(spark: SparkSession, folder: str) -> DataFrame:
    """Count posts per week, labelled by its Sunday."""
    return _posts_per_period(spark, folder, "W")


def posts_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Count posts per month, labelled by the month-end date."""
    return _posts_per_period(spark, folder, "M")


def posts_per_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Count posts per calendar quarter, labelled by the quarter-end date."""
    return _posts_per_period(spark, folder, "Q")


def posts_per_fiscal_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Count posts per quarter of a fiscal year ending in January."""
    return _posts_per_period(spark, folder, "Q-JAN")


def posts_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count posts per year, labelled 31 December."""
    return _posts_per_period(spark, folder, "Y")


def posts_per_seven_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Count posts per seven-hour interval, which does not divide a day evenly."""
    return _posts_per_period(spark, folder, "7H")


POSTS_PER_HOUR_SQL = _posts_per_period_sql("H")
POSTS_PER_DAY_SQL = _posts_per_period_sql("D")
POSTS_PER_BUSINESS_DAY_SQL = _posts_per_period_sql("B")
POSTS_PER_WEEK_SQL = _posts_per_period_sql("W")
POSTS_PER_MONTH_SQL = _posts_per_period_sql("M")
POSTS_PER_QUARTER_SQL = _posts_per_period_sql("Q")
POSTS_PER_FISCAL_QUARTER_SQL = _posts_per_period_sql("Q-JAN")
POSTS_PER_YEAR_SQL = _posts_per_period_sql("Y")
POSTS_PER_SEVEN_HOURS_SQL = _posts_per_period_sql("7H")


def _by_calendar_sql(table: str, date_column: str) -> str:
    return f"""(
    SELECT t.*, period
    FROM (
        SELECT *, unnest((SELECT list(DISTINCT calendar_name) FROM calendar_days)) AS calendar_name
        FROM {table} WHERE {date_column} IS NOT NULL
    ) AS t
    LEFT JOIN calendar_days AS c
           ON c.calendar_name = t.calendar_name AND calendar_date = {date_column}::DATE
)"""


def posts_per_calendar_period(spark: SparkSession, folder: str) -> DataFrame:
    """Count posts per period of each reporting calendar."""
    posts = load(spark, folder, "forum_posts")
    calendars = load(spark, folder, "calendar_days")
    profiles = profile_calendars(posts, "posted_at", calendars, columns=["posted_at"])
    return profiles.select(F.col("freq").alias("calendar_name"), "period", "n")


POSTS_PER_CALENDAR_PERIOD_SQL = f"""
SELECT calendar_name, period, count(*) AS n
FROM {_by_calendar_sql("forum_posts", "posted_at")} GROUP BY ALL"""


def hourly_request_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the request log by hour to expose short incidents that daily profiles would hide."""
    columns = ["latency_ms", "score", "debt_ratio", "retries", "channel"]
    profiles = profile(
        load(spark, folder, "model_inferences"), "event_time", "H", columns=columns
    )
    return exact_report(profiles, "period", "column_name")


HOURLY_REQUEST_PROFILES_SQL = profile_sql(
    "model_inferences",
    "event_time",
    "H",
    "latency_ms score debt_ratio retries",
    "channel",
)


def daily_event_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute full daily profiles of every event column."""
    return full_report(
        profile(load(spark, folder, "events"), "ts"), "period", "column_name"
    )


def business_day_comment_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Profile comments by business day."""
    profiles = profile(load(spark, folder, "forum_comments"), "time_ts", "B")
    return exact_report(profiles, "period", "column_name")


BUSINESS_DAY_COMMENT_PROFILES_SQL = profile_sql("forum_comments", "time_ts", "B")


def weekly_post_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Profile posts by week."""
    profiles = profile(load(spark, folder, "forum_posts"), "posted_at", "W")
    return exact_report(profiles, "period", "column_name")


WEEKLY_POST_PROFILES_SQL = profile_sql("forum_posts", "posted_at", "W")


def monthly_ledger_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Profile ledger transactions by month."""
    profiles = profile(
        load(spark, folder, "ledger_transactions"), "block_timestamp", "M"
    )
    return exact_report(profiles, "period", "column_name")


MONTHLY_LEDGER_PROFILES_SQL = profile_sql("ledger_transactions", "block_timestamp", "M")


def quarterly_order_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Profile orders by quarter."""
    profiles = profile(load(spark, folder, "orders"), "o_orderdate", "Q")
    return exact_report(profiles, "period", "column_name")


QUARTERLY_ORDER_PROFILES_SQL = profile_sql("orders", "o_orderdate", "Q")


def yearly_line_item_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute full yearly profiles of every line item column."""
    profiles = profile(load(spark, folder, "lineitem"), "l_shipdate", "Y")
    return full_report(profiles, "period", "column_name")


def fixed_width_event_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Profile events at four fixed intervals in one scan; two do not divide a day evenly."""
    events = load(spark, folder, "events")
    profiles = profile_frequencies(
        events, "ts", FIXED_WIDTHS, columns=["value", "event_type"]
    )
    return exact_report(profiles, "freq", "period", "column_name")


FIXED_WIDTH_EVENT_PROFILES_SQL = union_sql(
    *(
        profile_sql("events", "ts", freq, "value", "event_type", freq=f"'{freq}'")
        for freq in FIXED_WIDTHS
    )
)


def anchored_post_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Profile posts by start-labelled periods, weeks ending Wednesday and fiscal periods."""
    frequencies = [frequency(alias) for alias in ANCHORED_CALENDARS]
    posts = load(spark, folder, "forum_posts")
    columns = ["score", "descendants", "url"]
    profiles = profile_frequencies(posts, "posted_at", frequencies, columns=columns)
    return exact_report(profiles, "freq", "period", "column_name")


ANCHORED_POST_PROFILES_SQL = union_sql(
    *(
        profile_sql(
            "forum_posts",
            "posted_at",
            freq,
            "score descendants",
            "url",
            freq=f"'{freq}'",
        )
        for freq in ANCHORED_CALENDARS
    )
)


def accounting_ledger_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Profile ledger fees by semi-month and by business month, quarter and year."""
    ledger = load(spark, folder, "ledger_transactions")
    profiles = profile_frequencies(
        ledger, "block_timestamp", ACCOUNTING_CALENDARS, columns=["fee"]
    )
    return exact_report(profiles, "freq", "period", "column_name")


def calendar_ledger_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the ledger by reporting calendar; dates missing from a calendar get a null period."""
    ledger = load(spark, folder, "ledger_transactions")
    calendars = load(spark, folder, "calendar_days")
    columns = ["size_bytes", "output_value", "fee"]
    profiles = profile_calendars(ledger, "block_timestamp", calendars, columns=columns)
    return exact_report(
        profiles, F.col("freq").alias("calendar_name"), "period", "column_name"
    )


_CALENDAR_LEDGER_CELLS_SQL = cells_sql(
    _by_calendar_sql("ledger_transactions", "block_timestamp"),
    {"calendar_name": "calendar_name", "period": "period"},
    "size_bytes output_value fee",
)
CALENDAR_LEDGER_PROFILES_SQL = f"""
SELECT calendar_name, period, column_name, {EXACT_STATISTICS_SQL}
FROM {_CALENDAR_LEDGER_CELLS_SQL} GROUP BY ALL"""
