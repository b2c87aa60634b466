"""The profiling job: read and profile a source, publish the profiles and write each to a file."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.errors import InvalidOption
from tallyframe.functions.columns import require_columns
from tallyframe.functions.event_time import event_time
from tallyframe.functions.periods import frequency
from tallyframe.operators.profiling import profile
from tallyframe.operators.segments import (
    Segmentation,
    validate_segment_nulls,
    segment_columns,
    segment_name,
)
from tallyframe.sinks.deliveries import DELIVERY
from tallyframe.sinks.profile_files import write_profile_files
from tallyframe.sinks.profile_table import ProfileTable, addressed
from tallyframe.sources.selectors import DaySource, Source, read_days
from tallyframe.sources.warehouse import Warehouse
from tallyframe.storage import ObservedCounts

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ProfileJob:
    """Configuration for a profiling job. Options are validated on construction.

    Attributes:
        source: a table, a query, or one day of a table.
        date_column: the event time column that assigns each row to a period.
        org_id, dataset_id: the dataset that the profiles are published to.
        output_path: the root directory for the per-profile files.
        frequency: the period granularity. A day source allows only ``D``.
        segments: the segment columns, as a list or a comma-separated string.
        columns: the columns to profile; defaults to all.
        keep_null_segments: allow nulls in a multi-column segmentation.
        time_unit: the epoch unit of a numeric date column.
        strict_time: fail on unparseable strings in the date column instead of dropping the row.
        run_name: runs with the same name overwrite each other's entire output. By default, all
            runs over the same source and date column share a name. Use distinct names if the
            source expires old rows whose profiles should be retained.
        tasks: repartition the input into this many partitions first. This is a full shuffle, so
            it only helps if Spark can't split the source.
    """

    source: Source
    date_column: str
    org_id: str
    dataset_id: str
    output_path: str
    frequency: str = "D"
    segments: Segmentation = None
    columns: Sequence[str] | None = None
    keep_null_segments: bool = False
    time_unit: str = "ns"
    strict_time: bool = True
    run_name: str | None = None
    tasks: int | None = None

    def __post_init__(self) -> None:
        for name in ("source", "date_column", "org_id", "dataset_id", "output_path"):
            if not getattr(self, name):
                raise InvalidOption("missing_option", f"the job needs a {name}")
        if isinstance(self.source, DaySource) and self.frequency != "D":
            raise InvalidOption(
                "not_daily", "a day source can only be profiled at frequency D"
            )
        frequency(self.frequency)
        segment_columns(self.segments)

    @property
    def feed(self) -> dict[str, str]:
        """The partition of the profile table that the job publishes to."""
        return {
            "org_id": self.org_id,
            "dataset_id": self.dataset_id,
            "freq": frequency(self.frequency).alias,
            "segment_name": segment_name(self.segments),
        }

    @property
    def delivery(self) -> str:
        """The name under which the job's output is stored. A rerun overwrites that output."""
        digest = hashlib.sha256(
            f"{self.source.origin}\n{self.date_column}".encode()
        ).hexdigest()
        name = self.run_name or digest[:12]
        return (
            f"{self.source.day}_{name}" if isinstance(self.source, DaySource) else name
        )

    @property
    def run(self) -> dict[str, str]:
        """The key of the job's output in the profile table: its feed and delivery name."""
        return {**self.feed, DELIVERY: self.delivery}


@dataclass(frozen=True)
class JobOutcome:
    """Counts of the profiles a run published and the rows it dropped for a null event time."""

    profiles: int
    rows_without_time: int


def read_validated_rows(
    warehouse: Warehouse, job: ProfileJob, days: Sequence[DaySource] = ()
) -> tuple[DataFrame, Column]:
    """Read the source, validate its columns and segments, and return its rows and event time.

    For a job with a day source, ``days`` overrides the job's own day and is read in one scan.
    """
    time_options = {"unit": job.time_unit, "strict": job.strict_time}
    if isinstance(job.source, DaySource):
        df, time_col = read_days(
            warehouse, days or [job.source], job.date_column, **time_options
        )
    else:
        df = job.source.read(warehouse)
        time_col = event_time(df, job.date_column, **time_options)
    require_columns(df, [*segment_columns(job.segments), *(job.columns or ())])
    if not job.keep_null_segments:
        validate_segment_nulls(df, job.segments)
    return (df.repartition(job.tasks) if job.tasks else df), time_col


def build_job_profiles(job: ProfileJob, df: DataFrame, time_col: Column) -> DataFrame:
    """Build profiles tagged with the job's dataset. Rows with no event time get a null period."""
    profiles_df = profile(
        df,
        time_col,
        job.frequency,
        segments=job.segments,
        columns=job.columns,
        keep_untimed=True,
    )
    return addressed(profiles_df, job.org_id, job.dataset_id)


def count_null_time_rows(job: ProfileJob, df: DataFrame) -> Column:
    """Build an aggregate expression that counts the rows of ``df`` with a null event time.

    Evaluate it over profiles that include those of ``job``.
    """
    is_job_freq = F.col("freq") == job.feed["freq"]
    should_count = is_job_freq & (
        F.col("column_name") == (job.columns or df.columns)[0]
    )
    return F.sum(F.when(F.col("period").isNull() & should_count, F.col("n")))


def log_outcome(
    job: ProfileJob, profile_count: int, null_time_count: int
) -> JobOutcome:
    """Log and return the outcome of a run, warning if any rows were dropped."""
    dataset = f"{job.org_id}/{job.dataset_id}"
    if null_time_count:
        warning = "%d rows have no time in %s and are in no profile of %s"
        log.warning(warning, null_time_count, job.date_column, dataset)
    log.info("published %d profiles to %s", profile_count, dataset)
    return JobOutcome(profile_count, null_time_count)


def run_job(warehouse: Warehouse, job: ProfileJob, table: ProfileTable) -> JobOutcome:
    """Run ``job``. Nothing is written if validation fails.

    In both the table and the files, the run overwrites each period it has rows for and deletes
    periods present only in an earlier run of the same name. The files are built from the published
    rows, so the source is profiled once and both outputs contain identical sketches even if
    executors are lost between the writes.
    """
    df, time_col = read_validated_rows(warehouse, job)
    metrics = ObservedCounts(untimed=count_null_time_rows(job, df))
    profiles_df = metrics.watch(build_job_profiles(job, df, time_col)).filter(
        F.col("period").isNotNull()
    )
    published_df = table.publish_runs(
        profiles_df.withColumn(DELIVERY, F.lit(job.delivery)), [job.run]
    )
    return log_outcome(
        job, write_profile_files(published_df, job.output_path), metrics["untimed"]
    )
