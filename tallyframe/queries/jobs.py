"""Queries that run the profiling job in each mode in a new shared directory and read its output."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.errors import NullSegments
from tallyframe.operators.segments import segment_columns
from tallyframe.plans.backfill import Backfill
from tallyframe.plans.job import ProfileJob, run_job
from tallyframe.queries.reporting import full_report, segment
from tallyframe.sinks.profile_files import read_profile_files
from tallyframe.sinks.profile_table import ProfileTable
from tallyframe.sources.selectors import DaySource, Source, SqlSource, TableSource
from tallyframe.sources.warehouse import FolderWarehouse
from tallyframe.storage import new_checkpoint_path

POSTS = "lake.raw.forum_posts"
COMMENTS = "lake.raw.forum_comments"
LEDGER = "lake.raw.ledger_transactions"
INFERENCES = "lake.raw.model_inferences"

_POSTS_WITH_DEAD_FILLED = (
    "SELECT * EXCEPT (dead), coalesce(dead, false) AS dead FROM forum_posts"
)


def _prepare_job(
    spark: SparkSession,
    source: Source,
    date_column: str,
    dataset_id: str,
    **options: str,
) -> tuple[ProfileJob, ProfileTable]:
    output_dir = new_checkpoint_path(spark, "job")
    job = ProfileJob(
        source, date_column, "org-0", dataset_id, f"{output_dir}/files", **options
    )
    return job, ProfileTable(spark, f"{output_dir}/profiles")


def _publish_and_read(folder: str, job: ProfileJob, table: ProfileTable) -> DataFrame:
    run_job(FolderWarehouse(table.spark, folder), job, table)
    return table.read(**job.feed)


def yearly_posts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every column of the forum posts by year in table mode."""
    job, table = _prepare_job(
        spark, TableSource(POSTS), "posted_at", "model-42", frequency="Y"
    )
    return full_report(_publish_and_read(folder, job, table), "period", "column_name")


def yearly_ledger_job(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the ledger by year in table mode, covering decimal, binary and nested array types."""
    job, table = _prepare_job(
        spark, TableSource(LEDGER), "block_timestamp", "model-42", frequency="Y"
    )
    return full_report(_publish_and_read(folder, job, table), "period", "column_name")


def yearly_query_job(spark: SparkSession, folder: str) -> DataFrame:
    """Profile a query result by year in SQL mode and read back the per-profile files."""
    source = SqlSource("select * from ledger_transactions")
    job, table = _prepare_job(spark, source, "fake_time_2", "model-42", frequency="Y")
    run_job(FolderWarehouse(spark, folder), job, table)
    return full_report(
        read_profile_files(spark, job.output_path), "period", "column_name"
    )


def default_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the full comment history by day, using the default options."""
    job, table = _prepare_job(spark, TableSource(COMMENTS), "time_ts", "model-1")
    return full_report(_publish_and_read(folder, job, table), "period", "column_name")


def segmented_posts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Profile posts by year, segmented by the `kind` column."""
    job, table = _prepare_job(
        spark,
        TableSource(POSTS),
        "posted_at",
        "model-42",
        frequency="Y",
        segments="kind",
    )
    keys = ("period", segment(0, "segment_value"), "column_name", "segment_name")
    return full_report(_publish_and_read(folder, job, table), *keys)


def segmented_query_job(spark: SparkSession, folder: str) -> DataFrame:
    """Profile posts segmented by `kind` and `dead`, using a query that fills nulls in `dead`."""
    source = SqlSource(_POSTS_WITH_DEAD_FILLED)
    job, table = _prepare_job(
        spark, source, "posted_at", "model-14", frequency="Y", segments="kind, dead"
    )
    keys = (
        "period",
        segment(0, "segment_kind"),
        segment(1, "segment_dead"),
        "column_name",
    )
    return full_report(_publish_and_read(folder, job, table), *keys, "segment_name")


def null_segment_rejection(spark: SparkSession, folder: str) -> DataFrame:
    """Segment by two columns without filling nulls and report the validation result per column."""
    job, table = _prepare_job(
        spark,
        TableSource(POSTS),
        "posted_at",
        "model-14",
        frequency="Y",
        segments="kind, dead",
    )
    null_counts, error_column, published_count = (
        dict.fromkeys(segment_columns(job.segments), 0),
        None,
        0,
    )
    try:
        published_count = run_job(FolderWarehouse(spark, folder), job, table).profiles
    except NullSegments as exc:
        null_counts, error_column = exc.null_counts, exc.column
    row_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(ordinal).alias("ordinal"),
            F.lit(null_count).cast("bigint").alias("null_count"),
            F.lit(name == error_column).alias("named_in_error"),
            F.lit(published_count).cast("bigint").alias("profiles_published"),
        )
        for ordinal, (name, null_count) in enumerate(null_counts.items(), start=1)
    ]
    return spark.tvf.inline(F.array(*row_structs))


NULL_SEGMENT_REFUSAL_SQL = """
SELECT unnest(['kind', 'dead']) AS column_name, unnest([1, 2]) AS ordinal,
       unnest([kinds, deads]) AS null_count,
       unnest([kinds > 0, kinds = 0 AND deads > 0]) AS named_in_error,
       CASE WHEN kinds + deads = 0 THEN profiles ELSE 0 END AS profiles_published
FROM (
    SELECT count(*) - count(kind) AS kinds, count(*) - count(dead) AS deads,
           count(DISTINCT (year(posted_at), kind, dead)) FILTER (WHERE posted_at IS NOT NULL)
               AS profiles
    FROM forum_posts
)"""


def yesterday_ledger_job(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the previous day's ledger rows in offset mode, with a run date of 2022-11-02."""
    source = DaySource(LEDGER, -1, today=date(2022, 11, 2))
    job, table = _prepare_job(spark, source, "fake_time_2", "model-42")
    return full_report(_publish_and_read(folder, job, table), "period", "column_name")


def zoned_comments_job(spark: SparkSession, folder: str) -> DataFrame:
    """Profile comments in offset mode in a time zone behind UTC.

    With a single segment column, nulls form their own segment.
    """
    source = DaySource(COMMENTS, -1, "America/Chicago", date(2022, 11, 2))
    job, table = _prepare_job(spark, source, "time_ts", "model-1", segments="dead")
    keys = ("period", segment(0, "segment_value"), "column_name")
    return full_report(_publish_and_read(folder, job, table), *keys)


def resumed_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt a seven-day backfill between publishing and writing files, then resume it."""
    source = DaySource(INFERENCES, -1, today=date(2022, 9, 22))
    job, table = _prepare_job(spark, source, "event_time", "model-1")
    backfill_args = (
        FolderWarehouse(spark, folder),
        job,
        range(-7, 0),
        table,
        f"{table.path}-progress",
    )
    interrupted_run = Backfill(*backfill_args, days_per_step=3).steps()
    for _ in ("first days published", "first days finished", "next days published"):
        next(interrupted_run)
    Backfill(*backfill_args).run()
    return full_report(table.read(**job.feed), "period", "column_name")


def overlapping_comment_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Run overlapping jobs for one dataset and read back both the profile table and the files.

    The jobs run sequentially over a full table, two SQL queries and a single day.
    """
    job, table = _prepare_job(spark, TableSource(COMMENTS), "time_ts", "model-1")
    recent_ranked_filter = "time_ts >= '2022-10-01' and ranking is not null"
    for source in (
        job.source,
        SqlSource(f"select * from {COMMENTS} where {recent_ranked_filter}"),
        DaySource(COMMENTS, -1, today=date(2022, 11, 2)),
        SqlSource(
            "SELECT id, time_ts, ranking FROM FORUM_COMMENTS WHERE time_ts < '2022-08-01'"
        ),
    ):
        run_job(FolderWarehouse(spark, folder), replace(job, source=source), table)
    table_df = table.read(**job.feed).withColumn("stored_in", F.lit("table"))
    files_df = read_profile_files(spark, job.output_path).withColumn(
        "stored_in", F.lit("files")
    )
    report_df = full_report(
        table_df.unionByName(files_df), "stored_in", "period", "column_name"
    )
    return report_df.drop("distinct_est", "top_item")
