"""Mergeable statistical profiles of tables, by period and segment, on Spark."""

from tallyframe.errors import InvalidOption, NullSegments
from tallyframe.functions.event_time import event_time
from tallyframe.functions.periods import frequency, time_bucket
from tallyframe.operators.merging import merge, rollup
from tallyframe.operators.profiling import profile
from tallyframe.operators.summary import frequent_item_table, quantile_table, summarize
from tallyframe.plans.job import ProfileJob, run_job
from tallyframe.sinks.profile_files import read_profile_files, write_profile_files
from tallyframe.sinks.profile_table import ProfileTable, addressed
from tallyframe.sources.selectors import DaySource, SqlSource, TableSource
from tallyframe.sources.warehouse import FolderWarehouse, Warehouse
from tallyframe.version import __version__

__all__ = [
    "DaySource",
    "FolderWarehouse",
    "InvalidOption",
    "NullSegments",
    "ProfileJob",
    "ProfileTable",
    "SqlSource",
    "TableSource",
    "Warehouse",
    "__version__",
    "addressed",
    "event_time",
    "frequency",
    "frequent_item_table",
    "merge",
    "profile",
    "quantile_table",
    "read_profile_files",
    "rollup",
    "run_job",
    "summarize",
    "time_bucket",
    "write_profile_files",
]
