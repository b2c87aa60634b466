"""Profile multiple tables with different schemas in one run."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from tallyframe.operators.profiling import profile
from tallyframe.sinks.profile_table import ProfileTable, addressed
from tallyframe.sources.warehouse import Warehouse


def publish_tables(
    warehouse: Warehouse,
    date_columns: Mapping[str, str],
    freq: str,
    table: ProfileTable,
    org_id: str,
) -> None:
    """Publish the profiles of each table in ``date_columns`` to a dataset named after it.

    All tables and date columns are resolved before execution starts. The tables are then scanned
    in parallel and their profiles are committed together.
    """
    profile_dfs = [
        addressed(
            profile(warehouse.table(table_name), date_column, freq), org_id, table_name
        )
        for table_name, date_column in date_columns.items()
    ]
    table.publish(reduce(DataFrame.union, profile_dfs), "all-tables")
