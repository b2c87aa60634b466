"""Tests that approximate named queries stay within their error bounds of brute-force results."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from tallyframe.functions.sketches import RANK_PERCENTS
from tallyframe.queries import (
    drift,
    jobs,
    metrics,
    periods,
    quality,
    segments,
    sources,
    stores,
)
from tallyframe.queries.sql_parts import period_sql
from tests.helpers import (
    assert_distinct_estimate,
    assert_full_profiles,
    assert_quantile,
    at,
    approx,
    distinct_count,
    finite_values,
    collect_grouped_values,
    item_counts,
    rows_by_key,
)


def make_query_case(query, table, time_col, freq, *, where="true", columns="*", **keys):
    source = f"{table} WHERE {time_col} IS NOT NULL AND {where}"
    keys = {"period": period_sql(time_col, freq), **keys}
    return pytest.param(query, source, keys, columns, id=query.__name__)


POSTS = ("forum_posts", "posted_at")
COMMENTS = ("forum_comments", "time_ts")
REQUESTS = ("model_inferences", "event_time")
ITEMS = ("lineitem", "l_shipdate")
LEDGER = "ledger_transactions"
FILLED_POSTS = "(SELECT * REPLACE (coalesce(dead, false) AS dead) FROM forum_posts)"

FULL_PROFILE_CASES = [
    make_query_case(jobs.yearly_posts_job, *POSTS, "Y"),
    make_query_case(jobs.yearly_ledger_job, LEDGER, "block_timestamp", "Y"),
    make_query_case(jobs.yearly_query_job, LEDGER, "fake_time_2", "Y"),
    make_query_case(jobs.default_daily_job, *COMMENTS, "D"),
    make_query_case(
        jobs.segmented_posts_job,
        *POSTS,
        "Y",
        segment_value="kind",
        segment_name="'kind'",
    ),
    make_query_case(
        jobs.segmented_query_job,
        FILLED_POSTS,
        "posted_at",
        "Y",
        segment_kind="kind",
        segment_dead="dead::VARCHAR",
        segment_name="'kind,dead'",
    ),
    make_query_case(
        jobs.yesterday_ledger_job,
        LEDGER,
        "fake_time_2",
        "D",
        where="fake_time_2::DATE = '2022-11-01'",
    ),
    make_query_case(
        jobs.zoned_comments_job,
        *COMMENTS,
        "D",
        where="time_ts::DATE = '2022-10-31'",
        segment_value="dead::VARCHAR",
    ),
    make_query_case(
        jobs.resumed_backfill,
        *REQUESTS,
        "D",
        where="event_time::DATE BETWEEN '2022-09-15' AND '2022-09-21'",
    ),
    make_query_case(sources.order_query_profiles, "orders", "o_orderdate", "Y"),
    make_query_case(
        sources.yesterday_event_profile,
        "events",
        "ts",
        "D",
        where="ts::DATE = '2024-01-14'",
    ),
    make_query_case(periods.daily_event_profiles, "events", "ts", "D"),
    make_query_case(periods.yearly_line_item_profiles, *ITEMS, "Y"),
    make_query_case(
        segments.return_flag_profiles, *ITEMS, "Y", return_flag="l_returnflag"
    ),
    make_query_case(
        segments.flag_and_status_profiles,
        *ITEMS,
        "Y",
        return_flag="l_returnflag",
        line_status="l_linestatus",
    ),
    make_query_case(
        segments.author_profiles,
        *POSTS,
        "Y",
        columns="score, ranking, kind, url",
        author="author",
    ),
    make_query_case(metrics.wide_table_profiles, "feature_snapshots", "taken_at", "M"),
    make_query_case(
        stores.quarters_from_stored_days,
        *POSTS,
        "Q",
        columns="author, url, score, ranking, dead",
    ),
    make_query_case(stores.weeks_from_loads, *COMMENTS, "W"),
]


@pytest.mark.parametrize(("query", "source", "keys", "columns"), FULL_PROFILE_CASES)
def test_full_profiles(result_of, db, query, source, keys, columns):
    assert_full_profiles(result_of(query), db, source, keys, columns)


def test_history_from_files(spark, tables, db):
    month_count_sql = (
        "count(DISTINCT last_day(block_timestamp)) OVER (PARTITION BY is_coinbase)"
    )
    keys = {"is_coinbase": "is_coinbase", "file_count": month_count_sql}
    report = stores.history_from_files(spark, tables)
    assert_full_profiles(
        report, db, LEDGER, keys, "tx_hash, size_bytes, lock_time, fee"
    )


def values_by_period(db, table, time_col, freq, columns, *keys):
    source = f"{table} WHERE {time_col} IS NOT NULL"
    return collect_grouped_values(
        db, source, [*keys, period_sql(time_col, freq)], columns
    )[0]


def test_quantiles(spark, tables, db):
    columns = "age, amount, income, debt_ratio, balance, latency_ms, score"
    groups = values_by_period(db, *REQUESTS, "M", columns)
    rows = rows_by_key(
        metrics.feature_quantiles(spark, tables),
        "period",
        "column_name",
        "rank_percent",
    )
    assert len(rows) == len(groups) * len(RANK_PERCENTS)
    for key, values in groups.items():
        numbers = finite_values(values)
        estimates = [rows[(*key, percent)].quantile_est for percent in RANK_PERCENTS]
        assert estimates == sorted(estimates)
        for percent, estimate in zip(RANK_PERCENTS, estimates):
            assert rows[(*key, percent)].n_finite == len(numbers)
            assert_quantile(estimate, numbers, percent / 100)


def test_histograms(spark, tables, db):
    groups = values_by_period(db, *REQUESTS, "M", "age, debt_ratio, balance, score")
    rows = rows_by_key(
        metrics.feature_histograms(spark, tables), "period", "column_name", "bin_number"
    )
    assert len(rows) == len(groups) * 10
    for (period, name), values in groups.items():
        numbers = np.array(finite_values(values))
        all_values = finite_values(
            [x for key, group in groups.items() if key[1] == name for x in group]
        )
        edges = np.linspace(min(all_values), max(all_values), 11)
        bins = [rows[period, name, bin_number] for bin_number in range(1, 11)]
        assert sum(row.count_est for row in bins) == len(numbers)
        for row, low, high in zip(bins, edges, edges[1:]):
            assert (row.low_edge, row.high_edge) == approx((low, high))
            in_bin = (numbers <= row.high_edge) & (
                (numbers > row.low_edge) | (row is bins[0])
            )
            assert abs(row.count_est - in_bin.sum()) <= max(0.04 * len(numbers), 1)


def test_distinct_counts(spark, tables, db):
    groups = values_by_period(db, *POSTS, "M", "* EXCLUDE (posted_at)")
    rows = rows_by_key(metrics.distinct_counts(spark, tables), "period", "column_name")
    assert rows.keys() == groups.keys()
    for key, values in groups.items():
        assert rows[key].n_values == len(values) - values.count(None)
        assert_distinct_estimate(rows[key].distinct_est, values)


def test_distinct_counts_to_date(spark, tables, db):
    groups = values_by_period(db, *POSTS, "M", "author, url, parent")
    rows = rows_by_key(
        metrics.distinct_counts_to_date(spark, tables), "period", "column_name"
    )
    assert rows.keys() == groups.keys()
    for (period, name), row in rows.items():
        by_lag = defaultdict(list)
        for (month, other_name), values in groups.items():
            if other_name == name and month <= period:
                by_lag[
                    (period.year - month.year) * 12 + period.month - month.month
                ] += values
        to_date = [
            value for values in by_lag.values() for value in values if value is not None
        ]
        assert row.values_to_date == len(to_date)
        assert_distinct_estimate(row.distinct_month, by_lag[0])
        assert_distinct_estimate(
            row.distinct_three_months, by_lag[0] + by_lag[1] + by_lag[2]
        )
        assert_distinct_estimate(row.distinct_to_date, to_date)


def test_frequent_values(spark, tables, db):
    items_by_group = defaultdict(dict)
    for row in metrics.frequent_values(spark, tables).collect():
        items_by_group[row.period, row.column_name][row.item] = row
    for key, values in values_by_period(
        db, *POSTS, "Y", "* EXCLUDE (posted_at)"
    ).items():
        counts, actual = item_counts(values), items_by_group.pop(key, {})
        total = counts.total()
        assert len(actual) <= 128
        assert {
            item for item, count in counts.items() if count > 0.05 * total
        } <= actual.keys()
        for item, row in actual.items():
            assert row.n_values == total and item in counts
            assert abs(row.count_est - counts[item]) <= 0.03 * total
        if len(counts) <= 32:
            assert {item: row.count_est for item, row in actual.items()} == counts
    assert not items_by_group


def test_numeric_drift(spark, tables, db):
    columns = "age, amount, income, debt_ratio, latency_ms, score"
    weekly_values, baselines = {}, defaultdict(list)
    for key, values in values_by_period(
        db, *REQUESTS, "W", columns, "org_id", "dataset_id"
    ).items():
        org, dataset, period, name = key
        if period < at("2022-09-05"):
            baselines[org, dataset, name] += finite_values(values)
        else:
            weekly_values[key] = finite_values(values)
    report = drift.weekly_numeric_drift(spark, tables)
    rows = rows_by_key(report, "org_id", "dataset_id", "period", "column_name")
    assert rows.keys() == weekly_values.keys()
    for key, row in rows.items():
        samples = [
            np.sort(weekly_values[key]),
            np.sort(baselines[key[0], key[1], key[3]]),
        ]
        assert [row.n_finite, row.baseline_n] == [len(sample) for sample in samples]
        if not row.n_finite or not row.baseline_n:
            assert row.ks_est is None
            continue
        current_cdf, baseline_cdf = (
            sample.searchsorted(np.concatenate(samples), "right") / len(sample)
            for sample in samples
        )
        assert row.ks_est == pytest.approx(
            np.abs(current_cdf - baseline_cdf).max(), abs=0.03
        )


def test_column_roles(spark, tables, db):
    groups, type_classes = collect_grouped_values(
        db, "feature_snapshots", [], "* EXCLUDE (taken_at)"
    )
    rows = rows_by_key(quality.feature_column_roles(spark, tables), "column_name")
    assert rows.keys() == type_classes.keys()
    for (name,), values in groups.items():
        row, null_count = rows[name], values.count(None)
        assert (row.n, row.null_count) == (len(values), null_count)
        assert row.is_constant == (distinct_count(values) == 1)
        assert_distinct_estimate(row.distinct_est, values)
        is_unique = row.distinct_est >= 0.9 * (len(values) - null_count)
        roles = {
            "empty": null_count == len(values),
            "constant": row.is_constant,
            "sparse": null_count > 0.9 * len(values),
            "identifier": type_classes[name] != "fractional" and is_unique,
            "category": row.distinct_est <= 50,
            "varied": True,
        }
        assert row.column_role == next(
            role for role, applies in roles.items() if applies
        )
