"""Queries for profiling job requests: validation results, target rows and run outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.plans.request_runs import run_requests
from tallyframe.plans.requests import (
    count_target_rows,
    resolve_target_days,
    validate_requests,
)
from tallyframe.queries.reporting import load
from tallyframe.queries.sql_parts import union_sql
from tallyframe.sinks.profile_table import ProfileTable
from tallyframe.sources.warehouse import FolderWarehouse
from tallyframe.storage import materialize, new_checkpoint_path

SCHEDULED_TABLES = {
    "forum_posts": "posted_at",
    "forum_comments": "time_ts",
    "ledger_transactions": "fake_time_2",
    "model_inferences": "event_time",
}

_IS_ZONE_SQL = (
    "coalesce(offset_timezone, 'UTC') IN (SELECT name FROM pg_timezone_names())"
)
_IS_TODAY_SQL = """(today_override IS NULL OR (try_cast(today_override AS DATE) IS NOT NULL
    AND regexp_full_match(today_override, '[0-9]{4}-[0-9]{2}-[0-9]{2}')))"""


def request_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``ok`` or the first validation error for each request, without reading its input."""
    requests = validate_requests(load(spark, folder, "job_requests"))
    return requests.select("request_id", "verdict", "segment_name")


REQUEST_VERDICTS_SQL = f"""
SELECT request_id, verdict,
       CASE WHEN verdict = 'ok' THEN coalesce(array_to_string(names, ','), '__all__') END
           AS segment_name
FROM (
    SELECT request_id, [trim(name) FOR name IN string_split(segment_columns, ',')] AS names,
           CASE
               WHEN (input_mode || date_column || org_id || dataset_id || output_path) IS NULL
                   THEN 'missing_option'
               WHEN input_mode NOT IN ('SQL', 'TABLE', 'OFFSET') THEN 'unknown_mode'
               WHEN input_mode = 'SQL' AND input_sql IS NULL THEN 'missing_sql'
               WHEN input_mode = 'OFFSET' AND input_offset IS NULL THEN 'missing_offset'
               WHEN input_mode <> 'SQL' AND NOT regexp_full_match(
                   coalesce(if(input_mode = 'TABLE', input_table, offset_table), ''),
                   '[^.]+[.:][^.]+[.][^.]+') THEN 'bad_table'
               WHEN input_mode = 'OFFSET' AND NOT {_IS_ZONE_SQL} THEN 'unknown_zone'
               WHEN input_mode = 'OFFSET' AND frequency <> 'D' THEN 'not_daily'
               WHEN input_mode = 'OFFSET' AND NOT {_IS_TODAY_SQL} THEN 'bad_today'
               WHEN input_mode = 'OFFSET' AND NOT regexp_full_match(input_offset, '[+-]?[0-9]+')
                   THEN 'bad_offset'
               WHEN list_contains(names, '') OR len(list_distinct(names)) < len(names)
                   THEN 'bad_segments'
               ELSE 'ok'
           END AS verdict
    FROM job_requests
)"""


def offset_request_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each offset request's target day and count the rows its run would read."""
    warehouse = FolderWarehouse(spark, folder)
    resolved_requests = resolve_target_days(warehouse.table("job_requests"))
    row_counts = count_target_rows(resolved_requests, warehouse, SCHEDULED_TABLES)
    return row_counts.select("request_id", "target_day", "row_count")


_SOURCE_DAYS_SQL = union_sql(
    *(
        f"SELECT '{table}.{date_column}' AS source, {date_column}::DATE AS day FROM {table}"
        for table, date_column in SCHEDULED_TABLES.items()
    )
)
OFFSET_REQUEST_TARGETS_SQL = f"""
WITH resolved AS (
    SELECT request_id, string_split(offset_table, '.')[-1] || '.' || date_column AS source,
           timezone(coalesce(offset_timezone, 'UTC'), timezone('UTC',
               coalesce(today_override::DATE, submitted_at::DATE)::TIMESTAMP))::DATE
               + input_offset::INT AS target_day
    FROM job_requests
    WHERE input_mode = 'OFFSET' AND regexp_full_match(input_offset, '[+-]?[0-9]{{1,4}}')
      AND {_IS_ZONE_SQL} AND {_IS_TODAY_SQL}
)
SELECT request_id, target_day,
       CASE WHEN r.source IN {tuple(map(".".join, SCHEDULED_TABLES.items()))} THEN count(day) END
           AS row_count
FROM resolved AS r LEFT JOIN ({_SOURCE_DAYS_SQL}) AS d ON d.source = r.source AND day = target_day
GROUP BY request_id, target_day, r.source"""


def request_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and write profiles for valid requests, and return the outcome of every request."""
    warehouse = FolderWarehouse(spark, folder)
    output_path = new_checkpoint_path(spark, "requests")
    profile_table = ProfileTable(spark, f"{output_path}/profiles")
    outcomes = run_requests(
        warehouse,
        warehouse.table("job_requests"),
        profile_table,
        f"{output_path}/files",
    )
    return materialize(outcomes, f"{output_path}/outcomes")
