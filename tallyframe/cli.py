"""The command line: run one profiling job, or a backfill of a daily one."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from tallyframe.errors import InvalidOption, NullSegments
from tallyframe.functions.event_time import NANOS_PER_UNIT
from tallyframe.plans.backfill import Backfill
from tallyframe.plans.job import ProfileJob, run_job
from tallyframe.plans.options import job_from_options
from tallyframe.sinks.profile_table import ProfileTable
from tallyframe.sources.selectors import DaySource
from tallyframe.sources.warehouse import FolderWarehouse, Warehouse

EXIT_INVALID_INPUT = 2

_JOB_OPTIONS = {
    "input_mode": "where the rows come from: TABLE, SQL or OFFSET",
    "input_table": "TABLE mode: the table, as catalog.schema.table",
    "input_sql": "SQL mode: the query, in Spark's dialect",
    "input_offset": "OFFSET mode: days from today, such as -1 for yesterday",
    "offset_table": "OFFSET mode: the table",
    "offset_timezone": "OFFSET mode: the IANA zone that chooses the day (default: UTC)",
    "today_override": "OFFSET mode: count from this YYYY-MM-DD instead of the UTC date",
    "date_column": "the column that places a row in a period",
    "frequency": "the periods, such as H, D, W, M, Q, Y or 15min (default: D)",
    "segment_columns": "comma-separated columns to segment by",
    "org_id": "the organization to publish to",
    "dataset_id": "the dataset to publish to",
    "output_path": "the folder for the one-profile files",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Parse ``argv`` and run the job. Return 0, or ``EXIT_INVALID_INPUT`` if validation fails."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyframe").setLevel(args.logging_level)
    try:
        _run_job(_build_job(args), args)
    except (InvalidOption, NullSegments) as exc:
        print(f"refused: {exc}", file=sys.stderr)
        return EXIT_INVALID_INPUT
    return 0


def _build_job(args: argparse.Namespace) -> ProfileJob:
    job = job_from_options(
        {name: getattr(args, name) for name in _JOB_OPTIONS},
        columns=args.columns,
        keep_null_segments=args.keep_null_segments,
        time_unit=args.time_unit,
        strict_time=not args.skip_bad_times,
        run_name=args.run_name,
        tasks=args.tasks,
    )
    if (args.backfill_days or args.local_day) and not isinstance(job.source, DaySource):
        raise InvalidOption(
            "missing_offset", "--backfill-days and --local-day need OFFSET mode"
        )
    return (
        replace(job, source=replace(job.source, local_day=True))
        if args.local_day
        else job
    )


def _run_job(job: ProfileJob, args: argparse.Namespace) -> None:
    spark = SparkSession.builder.appName(
        f"profile {job.org_id}/{job.dataset_id}"
    ).getOrCreate()
    warehouse = (
        FolderWarehouse(spark, args.warehouse) if args.warehouse else Warehouse(spark)
    )
    table = ProfileTable(spark, args.profile_table)
    if args.backfill_days:
        offsets = [
            job.source.offset - days_back for days_back in range(args.backfill_days)
        ]
        Backfill(warehouse, job, offsets, table, f"{table.path}/backfills").run()
    else:
        run_job(warehouse, job, table)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyframe", description=__doc__)
    for name, help_text in _JOB_OPTIONS.items():
        parser.add_argument(f"--{name.replace('_', '-')}", help=help_text)
    add = parser.add_argument
    add("--profile-table", required=True, help="the folder of the table to publish to")
    add(
        "--warehouse",
        help="a folder of <table>.parquet to use instead of the session's catalogs",
    )
    add(
        "--backfill-days",
        type=int,
        help="OFFSET mode: cover this many days, ending at the offset",
    )
    add(
        "--local-day",
        action="store_true",
        help="OFFSET mode: cut at the zone's own midnights",
    )
    add("--columns", nargs="+", help="the columns to profile (default: all)")
    add(
        "--skip-bad-times",
        action="store_true",
        help="leave out rows with unreadable date text",
    )
    add(
        "--keep-null-segments",
        action="store_true",
        help="allow nulls in several segment columns",
    )
    add(
        "--time-unit",
        choices=NANOS_PER_UNIT,
        default="ns",
        help="unit of a numeric date column",
    )
    add("--run-name", help="runs of the same name replace each other's whole output")
    add(
        "--tasks",
        type=int,
        help="deal the rows of an unsplittable source out to this many tasks",
    )
    add("--logging-level", choices=logging.getLevelNamesMapping(), default="INFO")
    return parser
