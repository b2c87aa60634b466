"""Queries that read each source type, and profiles of sources that transform their input."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators.profiling import profile
from tallyframe.queries.reporting import exact_report, full_report, segment
from tallyframe.queries.sql_parts import TABLE_COLUMNS, profile_sql
from tallyframe.sources.selectors import DaySource, SqlSource, TableSource, read_days
from tallyframe.sources.warehouse import FolderWarehouse

# Posts are deduplicated by id so the join doesn't duplicate comments. The null-safe join key forces
# a separate shuffle of the posts, which Spark needs to split partitions skewed by popular posts.
_REPLIES_WITH_PARENTS = """
WITH parents AS (
    SELECT id AS post_id, min(kind) AS kind, max(score) AS score, min(posted_at) AS posted_at
    FROM forum_posts
    WHERE id IS NOT NULL
    GROUP BY id
)
SELECT time_ts, ranking, kind AS parent_kind, score AS parent_score,
       CAST(time_ts - posted_at AS DECIMAL(18, 6)) AS reply_seconds
FROM forum_comments LEFT JOIN parents ON parent <=> post_id
"""

_LEDGER_OUTPUTS = """
SELECT block_timestamp, output.slot, output.amount, output.script_type,
       array_size(output.addresses) AS address_count
FROM ledger_transactions LATERAL VIEW explode(outputs) AS output
"""

_YESTERDAYS_EVENTS = {
    "table": "lake.raw.events",
    "offset": -1,
    "today": date(2024, 1, 15),
}


def table_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read all rows and columns of the comments through a table source."""
    return TableSource("lake:raw.forum_comments").read(FolderWarehouse(spark, folder))


TABLE_ROWS_SQL = "SELECT * FROM forum_comments"


def query_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read per-author activity through a SQL source with a backticked, fully qualified table."""
    query = """
        SELECT author, count(*) AS posts, max(score) AS best_score, max(posted_at) AS last_post
        FROM `lake.raw.forum_posts` GROUP BY author
    """
    return SqlSource(query).read(FolderWarehouse(spark, folder))


QUERY_ROWS_SQL = """
SELECT author, count(*) AS posts, max(score) AS best_score, max(posted_at) AS last_post
FROM forum_posts GROUP BY author"""


def day_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read the events for the day before 2024-01-15 through a day source."""
    df, _ = read_days(
        FolderWarehouse(spark, folder), [DaySource(**_YESTERDAYS_EVENTS)], "ts"
    )
    return df


DAY_ROWS_SQL = "SELECT * FROM events WHERE ts::DATE = DATE '2024-01-14'"


def zoned_day_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read the same day source in a time zone behind UTC, where it resolves to one day earlier."""
    source = DaySource(**_YESTERDAYS_EVENTS, timezone="America/Chicago")
    df, _ = read_days(FolderWarehouse(spark, folder), [source], "ts")
    return df


ZONED_DAY_ROWS_SQL = "SELECT * FROM events WHERE ts::DATE = DATE '2024-01-13'"


def order_query_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return full yearly profiles of a query over the orders."""
    orders = SqlSource("select * from orders").read(FolderWarehouse(spark, folder))
    profiles = profile(orders, "o_orderdate", "Y")
    return full_report(profiles, "period", "column_name")


def yesterday_event_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full profile of the events for the day before 2024-01-15."""
    df, day = read_days(
        FolderWarehouse(spark, folder), [DaySource(**_YESTERDAYS_EVENTS)], "ts"
    )
    return full_report(profile(df, day), "period", "column_name")


def local_day_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile inference requests for the 25-hour day when daylight saving time ended in Chicago."""
    source = DaySource(
        "model_inferences", -1, "America/Chicago", date(2022, 11, 7), local_day=True
    )
    df, day = read_days(FolderWarehouse(spark, folder), [source], "event_time")
    return exact_report(profile(df, day), "period", "column_name")


LOCAL_DAY_PROFILE_SQL = profile_sql(
    """(
        SELECT *, TIMESTAMP '2022-11-06' AS local_day FROM model_inferences
        WHERE event_time >= '2022-11-06 05:00:00' AND event_time < '2022-11-07 06:00:00'
    )""",
    "local_day",
    "D",
    *TABLE_COLUMNS["model_inferences"],
)


def reply_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly profiles of comments joined to their parent posts, segmented by post kind."""
    replies = SqlSource(_REPLIES_WITH_PARENTS).read(FolderWarehouse(spark, folder))
    columns = ["ranking", "parent_score", "reply_seconds"]
    profiles = profile(replies, "time_ts", "M", segments="parent_kind", columns=columns)
    return exact_report(profiles, "period", segment(0, "parent_kind"), "column_name")


REPLY_PROFILES_SQL = profile_sql(
    """(
        SELECT time_ts, ranking, kind, score AS parent_score,
               (epoch_us(time_ts) - epoch_us(posted_at)) / 1e6 AS reply_seconds
        FROM forum_comments AS c LEFT JOIN (
            SELECT id, min(kind) AS kind, max(score) AS score, min(posted_at) AS posted_at
            FROM forum_posts GROUP BY id
        ) AS p ON c.parent = p.id
    )""",
    "time_ts",
    "M",
    "ranking parent_score reply_seconds",
    parent_kind="kind",
)


def ledger_output_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return yearly profiles of exploded array elements, which a table profile would only count."""
    outputs = SqlSource(_LEDGER_OUTPUTS).read(FolderWarehouse(spark, folder))
    columns = ["slot", "amount", "address_count"]
    profiles = profile(
        outputs, "block_timestamp", "Y", segments="script_type", columns=columns
    )
    return exact_report(profiles, "period", segment(0, "script_type"), "column_name")


LEDGER_OUTPUT_PROFILES_SQL = profile_sql(
    """(
        SELECT block_timestamp, o.slot, o.amount, o.script_type, len(o.addresses) AS address_count
        FROM (SELECT block_timestamp, unnest(outputs) AS o FROM ledger_transactions)
    )""",
    "block_timestamp",
    "Y",
    "slot amount address_count",
    script_type="script_type",
)
