"""Tests that each named query with reference SQL returns the same rows as that SQL."""

from __future__ import annotations

import importlib
import inspect
import pkgutil

import pandas as pd
import pytest

import tallyframe.queries
from tallyframe.queries import periods, stores
from tests.helpers import assert_matches_sql, approx, rows_by_key


def exact_query_cases():
    for module_info in pkgutil.iter_modules(tallyframe.queries.__path__):
        module = importlib.import_module(f"tallyframe.queries.{module_info.name}")
        for name, query in inspect.getmembers(module, inspect.isfunction):
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if sql and query.__module__ == module.__name__:
                yield pytest.param(query, sql, id=name)
    for query in (stores.order_profiles_from_files, stores.order_profiles_from_table):
        yield pytest.param(query, stores.ORDER_STATUS_PROFILES_SQL, id=query.__name__)


@pytest.mark.parametrize(("query", "sql"), list(exact_query_cases()))
def test_query_matches_reference_sql(result_of, db, query, sql):
    assert_matches_sql(result_of(query), db, sql)


def test_accounting_calendars_match_pandas(spark, tables):
    ledger = pd.read_parquet(f"{tables}/ledger_transactions.parquet").set_index(
        "block_timestamp"
    )
    pandas_aliases = {
        "SM": "SME",
        "SMS": "SMS",
        "BM": "BME",
        "BMS": "BMS",
        "BQ": "BQE",
        "BY": "BYE",
    }
    expected = {
        (alias, period): (len(fees), approx(fees.mean()), approx(fees.std()))
        for alias, pandas_alias in pandas_aliases.items()
        for period, fees in ledger.fee.astype(float).groupby(
            pd.Grouper(freq=pandas_alias)
        )
        if len(fees)
    }
    report = periods.accounting_ledger_profiles(spark, tables).fillna(
        float("nan"), "stddev"
    )
    rows = rows_by_key(report, "freq", "period")
    assert {key: (row.n, row.mean, row.stddev) for key, row in rows.items()} == expected
