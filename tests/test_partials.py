"""Tests for uploaded partial profiles: retries, invalid rows, compaction, and streaming merge."""

from __future__ import annotations

from datetime import date

import pytest

from tallyframe import merge
from tallyframe.operators.partials import get_accepted_partials
from tallyframe.plans.compaction import PartialStore
from tallyframe.streaming.partials import PartialMergeStream
from tests.helpers import (
    LandingZone,
    assert_same_rows,
    at,
    create_df,
    rows_by_key,
    records,
)
from tests.pooling import POOLING_EDGE_CASES, expected_pooled_moments

UPLOADS_SCHEMA = (
    "state_id bigint, batch_id bigint, attempt bigint, uploaded_at timestamp_ntz, org_id string,"
    " dataset_id string, freq string, period timestamp_ntz, segment_name string,"
    " segment_value string, column_name string, n bigint, null_count bigint, n_integral bigint,"
    " n_finite bigint, mean double, m2 double, min_value double, max_value double,"
    " metadata array<struct<meta_key:string,meta_value:string>>"
)


def make_upload(
    batch_id, attempt, day, count, value, column="x", metadata=None, m2=0.0
):
    """Build a partial profile of ``count`` values equal to ``value`` (near it if ``m2`` is set)."""
    key = ("org", "model", "D", at(day), "__all__", None, column)
    return (
        0,
        batch_id,
        attempt,
        at(day),
        *key,
        count,
        0,
        count,
        count,
        value,
        m2,
        value,
        value,
        metadata,
    )


def test_ignores_superseded_attempts_and_invalid_moments(spark):
    uploads = [
        make_upload(1, 1, "2022-09-01", 100, 9.0),
        make_upload(1, 3, "2022-09-01", 1, 1.0),
        make_upload(1, 3, "2022-09-01", 3, 5.0),
        make_upload(2, 1, "2022-09-01", 50, float("nan")),
        make_upload(3, 1, "2022-09-01", 0, -7.0),
    ]
    row = merge(
        get_accepted_partials(create_df(spark, uploads, UPLOADS_SCHEMA))
    ).first()
    assert (row.n, row.n_finite, row.min_value, row.mean, row.m2) == (54, 54, 1, 4, 12)


def test_compaction_is_idempotent_and_keeps_rows_mergeable(spark, tmp_path):
    uploads = [
        make_upload(1, 1, "2022-09-01", 9, 9.0, metadata=[("owner", "z")]),
        make_upload(1, 2, "2022-09-01", 1, 1.0, metadata=[("owner", "a")]),
        make_upload(
            2, 1, "2022-09-30", 3, 5.0, metadata=[("owner", "b"), ("team", None)]
        ),
        make_upload(3, 1, "2022-09-02", 50, None),
        make_upload(4, 1, "2022-10-01", 3, 0.1),
    ]
    uploads = create_df(spark, uploads, UPLOADS_SCHEMA)
    store = PartialStore(spark, str(tmp_path), uploads.schema)
    store.add(uploads, "first")
    store.compact(date(2022, 10, 1))
    compacted = records(store.read())
    store.compact(date(2022, 10, 1))
    assert sorted(map(repr, records(store.read()))) == sorted(map(repr, compacted))
    store.add(
        create_df(spark, [make_upload(5, 1, "2022-09-09", 4, 8.0)], UPLOADS_SCHEMA),
        "late",
    )
    store.compact(date(2022, 10, 1))
    rows = rows_by_key(store.read(), "freq", "period")
    assert rows.keys() == {("M", at("2022-09-30")), ("D", at("2022-10-01"))}
    monthly = rows["M", at("2022-09-30")]
    assert (monthly.n, monthly.n_integral, monthly.mean, monthly.m2) == (58, 58, 6, 44)
    assert dict(monthly.metadata) == {"owner": "b", "team": None}


def test_retries_of_compacted_batch_are_not_counted(spark, tmp_path):
    initial_df = create_df(
        spark, [make_upload(1, 1, "2022-09-01", 9, 9.0)], UPLOADS_SCHEMA
    )
    late_uploads = [
        make_upload(1, 2, "2022-09-01", 500, 1.0),
        make_upload(2, 1, "2022-09-02", 1, 9.0),
    ]
    store = PartialStore(spark, str(tmp_path), initial_df.schema)
    for _ in ("run", "restart"):
        store.add(initial_df, "copy")
        store.compact(date(2022, 10, 1))
        store.add(create_df(spark, late_uploads, UPLOADS_SCHEMA), "retry")
        assert sum(row.n for row in store.read().collect()) == 10
        assert [(row.batch_id, row.attempt) for row in store.too_late().collect()] == [
            (1, 2)
        ]


def test_stream_without_retries_pools_exactly_and_skips_old_contributions(
    spark, tmp_path
):
    cases = dict(
        enumerate(
            [*POOLING_EDGE_CASES, *(partials[::-1] for partials in POOLING_EDGE_CASES)]
        )
    )
    landing = LandingZone(spark, tmp_path, UPLOADS_SCHEMA)
    for batch_id in range(3):
        uploads = [
            make_upload(batch_id, 1, "2022-09-01", count, mean, str(case), m2=m2)
            for case, partials in cases.items()
            for count, mean, m2 in partials[batch_id::3]
        ]
        job = landing.feed(uploads, PartialMergeStream)
        for path in (tmp_path / "job/ledger").rglob("*.parquet"):
            path.write_text("spoiled for the test, so that reading it would fail")
    actual = {int(row.column_name): (row.mean, row.m2) for row in job.read().collect()}
    assert actual == {
        case: expected_pooled_moments(partials) for case, partials in cases.items()
    }


@pytest.mark.parametrize("order", [(0, 1, 2), (1, 2, 0)])
def test_retry_supersedes_lower_attempt_regardless_of_arrival_order(
    spark, tmp_path, order
):
    micro_batches = [
        [
            make_upload(1, 1, "2022-09-01", 5, -9.0),
            make_upload(1, 1, "2022-09-01", 5, 1.0, "gone"),
        ],
        [
            make_upload(1, 2, "2022-09-02", 1, 1.0),
            make_upload(2, 1, "2022-09-05", 2, 7.0, "other"),
        ],
        [make_upload(1, 2, "2022-09-03", 3, 5.0)],
    ]
    landing = LandingZone(spark, tmp_path, UPLOADS_SCHEMA)
    for index in order:
        job = landing.feed(micro_batches[index], PartialMergeStream)
    actual = job.read().select(
        "column_name", "first_period", "n", "min_value", "mean", "m2"
    )
    expected = [
        ("x", at("2022-09-02"), 4, 1.0, 4.0, 12.0),
        ("other", at("2022-09-05"), 2, 7.0, 7.0, 0.0),
    ]
    assert_same_rows(
        records(actual), [dict(zip(actual.columns, row)) for row in expected]
    )
