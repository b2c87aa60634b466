"""Backfill a daily job over a range of past days, in resumable steps."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyframe.errors import InvalidOption
from tallyframe.functions.columns import string_map_literal
from tallyframe.functions.event_time import utc_literal
from tallyframe.plans.job import ProfileJob, read_validated_rows, build_job_profiles
from tallyframe.sinks.deliveries import DELIVERY, DeliveryTable
from tallyframe.sinks.profile_files import write_profile_files
from tallyframe.sinks.profile_table import FEED_KEY, ProfileTable
from tallyframe.sources.selectors import DaySource
from tallyframe.sources.warehouse import Warehouse

PUBLISHED = "published"
FINISHED = "finished"

_PROGRESS_COLUMNS = ", ".join(
    [*(f"{name} string" for name in FEED_KEY), "run string", "day date"]
)


class BackfillStep(NamedTuple):
    """A batch of days that is ``published``, or ``finished`` (files written, progress recorded)."""

    stage: str
    days: list[date]


class Backfill:
    """Run ``job``, which reads one day of a table, for each of ``offsets``.

    Each day's output uses the same delivery name as the scheduled job, so reruns are idempotent.
    A day is recorded at ``progress_path`` only after its files are written. Empty days are also
    recorded, and recorded days are skipped. Each scan covers ``days_per_step`` days.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        job: ProfileJob,
        offsets: Iterable[int],
        table: ProfileTable,
        progress_path: str,
        *,
        days_per_step: int = 31,
    ):
        if not isinstance(job.source, DaySource):
            raise InvalidOption(
                "missing_offset", "a backfill repeats a job with a day source"
            )
        self.warehouse = warehouse
        self.job = job
        self.table = table
        self.days_per_step = days_per_step
        self.runs = [
            replace(job, source=replace(job.source, offset=offset))
            for offset in sorted(set(offsets))
        ]
        schema = StructType.fromDDL(_PROGRESS_COLUMNS)
        self.progress = DeliveryTable(
            warehouse.spark, progress_path, schema, partition_by=FEED_KEY
        )

    def pending(self) -> list[ProfileJob]:
        """Return the daily runs not yet recorded as finished, oldest first."""
        progress_df = self.progress.read(**self.job.feed).select("run").distinct()
        finished_runs = {row.run for row in progress_df.collect()}
        return [run for run in self.runs if run.delivery not in finished_runs]

    def steps(self) -> Iterator[BackfillStep]:
        """Process pending days, yielding after each durable write. Safe to stop at any point."""
        pending_runs = self.pending()
        for start in range(0, len(pending_runs), self.days_per_step):
            runs = pending_runs[start : start + self.days_per_step]
            days = [run.source.day for run in runs]
            published_df = self._publish(runs)
            yield BackfillStep(PUBLISHED, days)
            self._finish(runs, published_df)
            yield BackfillStep(FINISHED, days)

    def run(self) -> list[date]:
        """Process all pending days and return them."""
        return [
            day for step in self.steps() if step.stage == FINISHED for day in step.days
        ]

    def _publish(self, runs: Sequence[ProfileJob]) -> DataFrame:
        df, time_col = read_validated_rows(
            self.warehouse, self.job, [run.source for run in runs]
        )
        delivery_exprs = [
            F.when(F.col("period") == utc_literal(run.source.day), run.delivery)
            for run in runs
        ]
        profiles_df = build_job_profiles(self.job, df, time_col).withColumn(
            DELIVERY, F.coalesce(*delivery_exprs)
        )
        return self.table.publish_runs(profiles_df, [job.run for job in runs])

    def _finish(self, runs: Sequence[ProfileJob], published_df: DataFrame) -> None:
        day_by_delivery = {run.delivery: run.source.day.isoformat() for run in runs}
        write_profile_files(published_df, self.job.output_path)
        progress_df = self.warehouse.spark.tvf.explode(
            string_map_literal(day_by_delivery)
        ).select(
            *(F.lit(value).alias(name) for name, value in self.job.feed.items()),
            F.col("key").alias("run"),
            F.col("value").cast("date").alias("day"),
        )
        self.progress.deliver(progress_df, runs[0].delivery)
