"""Run a table of requests with shared scans and record the outcome of each request.

Requests with the same source rows and segmentation are profiled together, regardless of frequency,
day or destination. If a group fails, its requests are retried individually, so a failure is only
recorded against the request that caused it.

When a source has many rows per profile, its groups also share a single scan: the source is profiled
once at a grain fine enough for all of them, and each group rolls up its profiles from that result.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor, as_completed
from contextlib import suppress
from dataclasses import asdict, dataclass
from typing import NamedTuple

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.errors import InvalidOption, NullSegments
from tallyframe.functions.periods import frequency
from tallyframe.operators.fanout import (
    Grain,
    merge_frequencies,
    profile_frequencies,
    plan_shared_grains,
)
from tallyframe.plans.job import (
    JobOutcome,
    ProfileJob,
    read_validated_rows,
    count_null_time_rows,
    log_outcome,
)
from tallyframe.plans.options import job_from_options
from tallyframe.plans.requests import ACCEPTED, validate_requests
from tallyframe.sinks.deliveries import DELIVERY
from tallyframe.sinks.profile_files import write_profile_files
from tallyframe.sinks.profile_table import FEED_KEY, ProfileTable
from tallyframe.sources.selectors import DaySource, get_full_scan_table
from tallyframe.sources.warehouse import Warehouse
from tallyframe.storage import ObservedCounts, materialize, temporary_folder

log = logging.getLogger(__name__)

_RUN_KEY = [*FEED_KEY, DELIVERY]

Jobs = Mapping[int, ProfileJob]
# Maps each request ID to its job outcome or failure reason.
Results = dict[int, JobOutcome | str]


def run_requests(
    warehouse: Warehouse,
    requests: DataFrame,
    table: ProfileTable,
    files_root: str,
    *,
    concurrency: int = 8,
) -> DataFrame:
    """Run every valid request as ``run_job`` would, and return one outcome per request.

    A request's ``output_path`` is a folder under ``files_root``, so no request can write outside
    that root. If several requests publish the same period, the highest request ID takes precedence.

    Returns:
        ``request_id``, ``status`` (``done``, ``refused`` or ``failed``), ``reason``, and the
        counts of published ``profiles`` and dropped ``rows_without_time``.
    """
    validated = validate_requests(requests).withColumn(
        "today_override",
        F.coalesce("today_override", F.to_date("submitted_at").cast("string")),
    )
    jobs, results = {}, {}
    for request in validated.filter(F.col("verdict") == ACCEPTED).toLocalIterator():
        try:
            jobs[request.request_id] = job_from_options(request.asDict())
        except InvalidOption as error:
            results[request.request_id] = error.reason

    spark = warehouse.spark
    with temporary_folder(spark, "shared") as temp_dir, ThreadPoolExecutor(
        concurrency
    ) as pool:

        def submit(task: Callable, *args: object) -> Future:
            # Each task needs its own copy of Spark's thread-local properties.
            return pool.submit(inheritable_thread_target(spark)(task), *args)

        launcher = _JobLauncher(warehouse, table, files_root, temp_dir)
        for wave in _plan_waves(jobs):
            scan_futures = [
                submit(launcher.share, groups)
                for groups in _group_by_source(warehouse, wave)
            ]
            ready_groups = (
                pair for scan in as_completed(scan_futures) for pair in scan.result()
            )
            for future in [submit(launcher.run, *pair) for pair in ready_groups]:
                results.update(future.result())
    return _build_outcomes(validated, results)


def _plan_waves(jobs: Jobs) -> list[list[Jobs]]:
    """Group jobs by scan and schedule them in waves in which no two groups write the same feed."""
    waves: dict[int, dict[tuple, dict]] = defaultdict(lambda: defaultdict(dict))
    latest_by_feed: dict[tuple, tuple[int, tuple]] = {}
    for request_id, job in sorted(jobs.items()):
        scan_key = (job.source.origin, job.date_column, _layout(job))
        feed_key = tuple(job.feed.values())
        wave_index, last_scan_key = latest_by_feed.get(feed_key, (0, scan_key))
        wave_index += last_scan_key != scan_key
        latest_by_feed[feed_key] = (wave_index, scan_key)
        waves[wave_index][scan_key][request_id] = job
    return [list(waves[index].values()) for index in sorted(waves)]


def _layout(job: ProfileJob) -> tuple[str, bool]:
    # Group sub-daily frequencies separately: merging that many profiles can cost more than a scan.
    return job.feed["segment_name"], frequency("D").nests_in(frequency(job.frequency))


def _group_by_source(warehouse: Warehouse, wave: Sequence[Jobs]) -> list[list[Jobs]]:
    """Group by source and date column, merging groups that differ only in how they name a table."""
    sources: dict[tuple, dict[tuple, dict]] = defaultdict(lambda: defaultdict(dict))
    for group in wave:
        job, table_key = _first_job(group), None
        # Ignore table lookup errors here; the affected requests will fail when they run.
        with suppress(PySparkException, Py4JJavaError):
            if table_name := get_full_scan_table(job.source):
                table_key = warehouse.table_key(table_name)
        source_key = table_key or (type(job.source), job.source.origin)
        sources[source_key, job.date_column][_layout(job)].update(group)
    return [list(groups.values()) for groups in sources.values()]


class _SharedProfiles(NamedTuple):
    """Materialized profiles of a source, at a grain that several groups can roll up from."""

    profiles: DataFrame
    grain: Grain


@dataclass(frozen=True)
class _JobLauncher:
    warehouse: Warehouse
    table: ProfileTable
    files_root: str
    scratch: str

    def share(
        self, groups: Sequence[Jobs]
    ) -> list[tuple[Jobs, _SharedProfiles | None]]:
        """Pair each of a source's groups with shared profiles, where a rollup is cheaper."""
        shared = {}
        if len(groups) > 1 and not _day_sources(groups[0]):
            try:
                shared = self._profile_once(groups)
            except (InvalidOption, PySparkException, Py4JJavaError) as error:
                log.warning("requests will read their source apart: %s", error)
        return [(group, shared.get(_grain(group))) for group in groups]

    def run(self, group: Jobs, shared: _SharedProfiles | None = None) -> Results:
        """Run a group with a shared scan, retrying its jobs individually to isolate failures."""
        try:
            return self._run_together(group, shared)
        except InvalidOption as error:
            return dict.fromkeys(group, error.reason)
        except NullSegments:
            # If several days were read, the nulls may affect only some of them.
            if len({source.day for source in _day_sources(group)}) < 2:
                return dict.fromkeys(group, "null_segments")
        except (PySparkException, Py4JJavaError):
            if len(group) == 1:
                log.exception("request %d failed", *group)
                return dict.fromkeys(group, "spark_error")
        return {
            request_id: self.run({request_id: job})[request_id]
            for request_id, job in group.items()
        }

    def _profile_once(self, groups: Sequence[Jobs]) -> dict[Grain, _SharedProfiles]:
        grains = []
        for group in groups:
            with suppress(InvalidOption, NullSegments):
                df, time_col = read_validated_rows(self.warehouse, _first_job(group))
                grains.append(_grain(group))
        shared_grains = (
            plan_shared_grains(df, time_col, grains) if len(grains) > 1 else {}
        )
        if not shared_grains:
            return {}
        base_grain = next(iter(shared_grains.values()))
        profiles = profile_frequencies(
            df,
            time_col,
            [base_grain.freq],
            segments=base_grain.segments,
            keep_untimed=True,
        )
        materialized = materialize(profiles, f"{self.scratch}/{min(groups[0])}")
        return dict.fromkeys(shared_grains, _SharedProfiles(materialized, base_grain))

    def _run_together(self, group: Jobs, shared: _SharedProfiles | None) -> Results:
        first_job = _first_job(group)
        df, time_col = read_validated_rows(
            self.warehouse, first_job, _day_sources(group)
        )
        freqs = [job.frequency for job in group.values()]
        if shared:
            profiles = merge_frequencies(*shared, freqs, segments=first_job.segments)
        else:
            profiles = profile_frequencies(
                df, time_col, freqs, segments=first_job.segments, keep_untimed=True
            )
        counts = ObservedCounts(untimed=count_null_time_rows(first_job, df))
        targets = _build_run_targets(df.sparkSession, group)
        is_requested = F.expr(
            "period IS NOT NULL AND (day IS NULL OR day = date(period))"
        )
        routed = (
            counts.watch(profiles)
            .join(targets, ["freq", "segment_name"])
            .filter(is_requested)
        )
        published = self.table.publish_runs(routed, [job.run for job in group.values()])
        with_paths = published.join(targets, _RUN_KEY).withColumn(
            "output_path", F.explode("output_paths")
        )
        write_profile_files(with_paths, self.files_root, within=["output_path"])
        count_rows = (
            published.groupBy(*_RUN_KEY)
            .agg(F.count_distinct("period", "segment_values"))
            .collect()
        )
        profile_counts = {tuple(run_key): count for *run_key, count in count_rows}
        return {
            request_id: log_outcome(
                job, profile_counts.get(tuple(job.run.values()), 0), counts["untimed"]
            )
            for request_id, job in group.items()
        }


def _first_job(group: Jobs) -> ProfileJob:
    return next(iter(group.values()))


def _grain(group: Jobs) -> Grain:
    return Grain.of(
        [job.frequency for job in group.values()], _first_job(group).segments
    )


def _day_sources(group: Jobs) -> list[DaySource]:
    return [job.source for job in group.values() if isinstance(job.source, DaySource)]


def _build_run_targets(spark: SparkSession, jobs: Jobs) -> DataFrame:
    """Return one row per distinct run in ``jobs``, with its ``day`` (if any) and output paths."""
    targets = {}
    for job in jobs.values():
        day = job.source.day if isinstance(job.source, DaySource) else None
        default_target = {**job.run, "day": day, "output_paths": []}
        target = targets.setdefault(tuple(job.run.values()), default_target)
        if job.output_path not in target["output_paths"]:
            target["output_paths"].append(job.output_path)
    extra_fields = {"day": pa.date32(), "output_paths": pa.list_(pa.string())}
    schema = pa.schema(dict.fromkeys(_RUN_KEY, pa.string()) | extra_fields)
    return spark.createDataFrame(pa.Table.from_pylist(list(targets.values()), schema))


def _build_outcomes(validated: DataFrame, results: Results) -> DataFrame:
    count_columns = ("profiles", "rows_without_time")
    records = [
        {
            "request_id": request_id,
            **({"failure": result} if isinstance(result, str) else asdict(result)),
        }
        for request_id, result in results.items()
    ]
    integer_fields = dict.fromkeys(("request_id", *count_columns), pa.int64())
    schema = pa.schema(integer_fields | {"failure": pa.string()})
    results_df = validated.sparkSession.createDataFrame(
        pa.Table.from_pylist(records, schema)
    )
    is_rejected = F.col("verdict") != ACCEPTED
    has_failed = F.col("failure").isNotNull()
    return validated.join(results_df, "request_id", "left").select(
        "request_id",
        F.when(is_rejected, "refused")
        .when(has_failed, "failed")
        .otherwise("done")
        .alias("status"),
        F.when(is_rejected, F.col("verdict"))
        .otherwise(F.col("failure"))
        .alias("reason"),
        *(F.coalesce(name, F.lit(0)).alias(name) for name in count_columns),
    )
