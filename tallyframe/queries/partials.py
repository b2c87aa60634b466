"""Queries that merge, roll up and serialize partial profiles uploaded by remote jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.merging import coarsen_periods, merge
from tallyframe.operators.metadata import merge_metadata_entries
from tallyframe.operators.partials import (
    PROFILE_KEY,
    get_accepted_partials,
    filter_daily_partials,
    filter_latest_attempts,
    roll_up_segments,
)
from tallyframe.operators.serialization import deserialize, serialize
from tallyframe.operators.windows import trailing_profiles
from tallyframe.queries.reporting import MODEL_KEY, POOLED_STATISTICS, load
from tallyframe.queries.sql_parts import (
    DAILY_PARTIALS_SQL,
    LATEST_ATTEMPTS_SQL,
    period_sql,
    pooled_sql,
)

SERIES_KEY = (*MODEL_KEY, "segment_name", "segment_value", "column_name")

_PROFILE_KEY_SQL = ", ".join(PROFILE_KEY)


def _load_accepted_partials(spark: SparkSession, folder: str) -> DataFrame:
    return get_accepted_partials(load(spark, folder, "partial_profiles"))


def merged_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all uploaded batches into one profile per key, deduplicating retried batches."""
    partials = _load_accepted_partials(spark, folder).withColumn(
        "merged_rows", F.lit(1)
    )
    count_columns = ("merged_rows", "n_integral", "n_fractional", "n_string")
    merged_profiles = merge(partials, summed=["merged_rows"])
    return merged_profiles.select(
        *PROFILE_KEY, "column_name", *count_columns, *POOLED_STATISTICS
    )


MERGED_UPLOADS_SQL = pooled_sql(
    LATEST_ATTEMPTS_SQL,
    f"{_PROFILE_KEY_SQL}, column_name",
    """count(*) AS merged_rows, sum(n_integral)::BIGINT AS n_integral,
       sum(n_fractional)::BIGINT AS n_fractional, sum(n_string)::BIGINT AS n_string""",
)


def weekly_and_monthly_rollups(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up the uploads to weekly and monthly profiles.

    Weekly uploads are excluded from the monthly rollup because a week can span two months.
    """
    source_freqs_by_target = {"W": ["H", "D", "W"], "M": ["H", "D"]}
    rollups = merge(
        coarsen_periods(_load_accepted_partials(spark, folder), source_freqs_by_target)
    )
    report = rollups.withColumns(
        {"target_freq": F.col("freq"), "freq": F.col("source_freq")}
    )
    return report.select("target_freq", *PROFILE_KEY, "column_name", *POOLED_STATISTICS)


WEEKLY_AND_MONTHLY_ROLLUPS_SQL = pooled_sql(
    f"""(
        SELECT 'W' AS target_freq, * REPLACE ({period_sql("period", "W")} AS period)
        FROM {LATEST_ATTEMPTS_SQL} WHERE freq IN ('H', 'D', 'W')
        UNION ALL
        SELECT 'M', * REPLACE ({period_sql("period", "M")} AS period)
        FROM {LATEST_ATTEMPTS_SQL} WHERE freq IN ('H', 'D')
    )""",
    f"target_freq, {_PROFILE_KEY_SQL}, column_name",
)


def overall_rollups(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up segments into the overall profile, which segmented uploads do not include."""
    keys = (*MODEL_KEY, "freq", "period", "segment_name", "column_name")
    overall_profiles = roll_up_segments(_load_accepted_partials(spark, folder))
    return overall_profiles.select(*keys, "segment_count", *POOLED_STATISTICS)


OVERALL_ROLLUPS_SQL = pooled_sql(
    f"(SELECT * FROM {LATEST_ATTEMPTS_SQL} WHERE segment_name <> '__all__')",
    "org_id, dataset_id, freq, period, segment_name, column_name",
    "count(DISTINCT [segment_value]) AS segment_count",
)


def trailing_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Merge daily profiles over a rolling seven-day window ending on each day with a profile."""
    rolling_profiles = trailing_profiles(
        filter_daily_partials(_load_accepted_partials(spark, folder)), days=7
    )
    return rolling_profiles.select(
        *SERIES_KEY, "period", "days_present", *POOLED_STATISTICS
    )


TRAILING_WEEKS_SQL = pooled_sql(
    f"""(
        SELECT d.* REPLACE (e.period AS period), d.period AS day
        FROM (SELECT DISTINCT {", ".join(SERIES_KEY)}, period FROM {DAILY_PARTIALS_SQL}) AS e
        JOIN {DAILY_PARTIALS_SQL} AS d
          ON {" AND ".join(f"d.{key} IS NOT DISTINCT FROM e.{key}" for key in SERIES_KEY)}
         AND d.period BETWEEN e.period - INTERVAL 6 DAY AND e.period
    )""",
    ", ".join([*SERIES_KEY, "period"]),
    "count(DISTINCT day)::INT AS days_present",
)


def merged_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each profile's metadata across uploads and set the integration name and version."""
    uploads = filter_latest_attempts(load(spark, folder, "partial_profiles"))
    return merge_metadata_entries(uploads, PROFILE_KEY)


STAMPED_METADATA_SQL = f"""
SELECT {_PROFILE_KEY_SQL}, entry.meta_key,
       CASE entry.meta_key WHEN 'integration' THEN 'spark'
                           WHEN 'integration_version' THEN '_dev_local'
                           ELSE max(entry.meta_value) END AS meta_value
FROM (
    SELECT *, unnest(list_concat(metadata, [
        {{'meta_key': 'integration', 'meta_value': ''}},
        {{'meta_key': 'integration_version', 'meta_value': ''}}
    ])) AS entry
    FROM {LATEST_ATTEMPTS_SQL}
)
WHERE entry.meta_key IS NOT NULL
GROUP BY {_PROFILE_KEY_SQL}, entry.meta_key"""


def decoded_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Serialize each uploaded profile to a binary payload and deserialize it from that alone."""
    uploads = load(spark, folder, "partial_profiles")
    keys = ("batch_id", "attempt", *PROFILE_KEY)
    payloads = serialize(uploads, keys).select("payload")
    return deserialize(payloads, uploads.schema, keys).select(
        "state_id",
        *PROFILE_KEY,
        *("column_name", "uploaded_at", "n", "null_count", "mean", "m2"),
        F.array_size("metadata").alias("metadata_entries"),
        "profile_rows",
        "payload_bytes",
    )
