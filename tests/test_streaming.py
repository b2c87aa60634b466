"""Tests that streaming jobs match batch results across restarts and replays."""

from __future__ import annotations

import re

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallyframe import profile, summarize
from tallyframe.sinks.deliveries import DeliveryTable
from tallyframe.streaming import job as stream_job
from tallyframe.streaming.alerts import RuleAlertStream
from tallyframe.streaming.json_landing import JsonLandingStream
from tallyframe.streaming.profiles import ClosedPeriodStream, ProfileStream
from tallyframe.streaming.repeats import deduplicate_stream
from tests.helpers import (
    LandingZone,
    assert_same_rows,
    at,
    get_executed_plan,
    create_df,
    rows_by_key,
    records,
    values_by_key,
)

EVENTS_SCHEMA = "id int, ts timestamp_ntz, kind string, x double"
EVENT_BATCHES = [
    [
        (1, at("2022-11-05"), "a", 1.0),
        (2, at("2022-11-05"), None, 2.0),
        (3, None, "a", 3.0),
    ],
    [(4, at("2022-11-09"), "a", None), (1, at("2022-11-05"), "a", 1.0)],
    [(5, at("2022-11-05"), "a", 7.0), (6, at("2019-01-01"), "b", float("nan"))],
]
RULES_SCHEMA = (
    "rule_id int, org_id string, dataset_id string, column_name string, metric string,"
    " low_bound double, high_bound double"
)
SCORES_SCHEMA = "org_id string, dataset_id string, ts timestamp_ntz, x double"


def assert_job_profiles_match(job, source_df):
    expected_df = summarize(profile(source_df, "ts", segments="kind"))
    assert_same_rows(
        records(summarize(job.read().drop("metadata"))), records(expected_df)
    )


def test_handles_duplicate_and_late_rows_across_restarts(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, EVENTS_SCHEMA)
    for batch in EVENT_BATCHES:
        job = landing.feed(
            batch, ProfileStream, "ts", segments="kind", unique_by=["id"]
        )
    assert_job_profiles_match(
        job, create_df(spark, sum(EVENT_BATCHES, []), EVENTS_SCHEMA).distinct()
    )
    assert {row.period for row in job.table.delivered(["batch-1"]).collect()} == {
        at("2022-11-09")
    }


def test_batch_replay_after_post_write_failure_is_idempotent(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stream_job, "BATCHES_PER_REWRITE", 1)
    landing = LandingZone(spark, tmp_path, EVENTS_SCHEMA)
    original_deliver = DeliveryTable.deliver
    landing.feed(EVENT_BATCHES[0], ProfileStream, "ts", segments="kind")

    def deliver_and_fail(*args, **kwargs):
        original_deliver(*args, **kwargs)
        raise RuntimeError("lost before the batch was committed")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(DeliveryTable, "deliver", deliver_and_fail)
        landing.feed(EVENT_BATCHES[1], ProfileStream, "ts", segments="kind")
    job = landing.feed(EVENT_BATCHES[2], ProfileStream, "ts", segments="kind")
    assert_job_profiles_match(
        job, create_df(spark, sum(EVENT_BATCHES, []), EVENTS_SCHEMA)
    )
    assert job.table.retired_folders()


def test_hot_key_is_partially_deduplicated_before_shuffle(spark):
    skewed_df = spark.range(60_000, numPartitions=2).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS key"
    )
    deduplicated_df = deduplicate_stream(skewed_df, ["key"])
    assert deduplicated_df.count() == 40_001
    assert re.search(
        r"(?s)Exchange.*ArrowEvalPython", get_executed_plan(deduplicated_df)
    )


def test_saved_state_is_preserved_when_column_is_added(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, EVENTS_SCHEMA)
    landing.feed(EVENT_BATCHES[0], ProfileStream, "ts", "Y", columns=["x"])
    job = landing.feed(
        EVENT_BATCHES[1], ProfileStream, "ts", "Y", columns=["id", "x", "kind"]
    )
    profiles_by_column = rows_by_key(job.read(), "column_name")
    assert {
        name: (row.n, row.max_value) for name, row in profiles_by_column.items()
    } == {
        "x": (4, 2),
        "id": (2, 4),
        "kind": (2, None),
    }


def test_late_rows_do_not_change_closed_period_metrics(spark, tmp_path):
    def create_event(event_time, arrival_time, x):
        return at(f"2022-11-05 {event_time}"), at(f"2022-11-05 {arrival_time}"), x

    landing = LandingZone(
        spark, tmp_path, "ts timestamp_ntz, seen timestamp_ntz, x double"
    )
    batches = [
        [
            create_event("01:00", "03:59:59.999999", 1.0),
            create_event("01:59", "04:00", 50.0),
        ],
        [create_event("01:30", "01:30", None), create_event("02:00", "23:00", 60.0)],
    ]
    for batch in batches:
        job = landing.feed(batch, ClosedPeriodStream, "ts", "seen", columns=["x"])
    profiles_by_hour = rows_by_key(
        job.read().withColumn("hour", F.hour("period")), "hour"
    )
    actual = {
        hour: (row.n, row.null_count, row.max_value, row.late_rows)
        for hour, row in profiles_by_hour.items()
    }
    assert actual == {1: (2, 1, 1.0, 1), 2: (0, 0, None, 1)}
    first_hour = summarize(job.read()).filter("n > 0").first()
    assert (first_hour.median, first_hour.distinct_est) == (1.0, 1)
    assert sorted(row.x for row in job.late_rows().collect()) == [50.0, 60.0]


def test_alert_is_raised_then_retracted(spark, tmp_path):
    rules = [
        (1, "org", "m", "x", "mean", 0.0, 5.0),
        (2, "org", "m", "x", "min", 1.0, float("nan")),
        (3, "org", "m", "x", "median", 99.0, None),
        (4, "org", "m", "ts", "null_fraction", 0.5, None),
    ]
    landing = LandingZone(spark, tmp_path, SCORES_SCHEMA)
    rules = create_df(spark, rules, RULES_SCHEMA)
    job = landing.feed(
        [("org", "m", at("2022-11-05"), 9.0)], RuleAlertStream, "ts", rules
    )
    assert values_by_key(job.read(), "breach", "rule_id") == {1: "high"}
    job = landing.feed(
        [("org", "m", at("2022-11-05"), 0.0)], RuleAlertStream, "ts", rules
    )
    assert values_by_key(job.read(), "breach", "rule_id") == {2: "low"}


def test_alerts_include_rows_ingested_before_any_rule_existed(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, SCORES_SCHEMA)
    job = landing.feed(
        [("org", "m", at("2022-11-05"), 9.0)],
        RuleAlertStream,
        "ts",
        create_df(spark, [], RULES_SCHEMA),
    )
    assert job.read().isEmpty()
    rules = create_df(spark, [(1, "org", "m", "x", "max", None, 5.0)], RULES_SCHEMA)
    job = landing.feed(
        [("org", "m", at("2022-11-05"), 0.0)], RuleAlertStream, "ts", rules
    )
    assert [(row.observed, row.n) for row in job.read().collect()] == [(9.0, 2)]


def test_new_json_keys_are_discovered_and_bad_lines_are_quarantined_once(
    spark, tmp_path
):
    landing = LandingZone(
        spark, tmp_path, "line_id int, landed timestamp_ntz, line string"
    )
    # Synthetic test data: lines 2 and 4 are malformed.
    batches = [
        [(1, at("2022-09-02"), '{"a":1}'), (2, at("2022-09-02"), '{"a":')],
        [(3, at("2022-09-01"), '{"a":2,"b":null}'), (4, at("2022-09-03"), None)],
        [],
    ]
    for batch in batches:
        job = landing.feed(batch, JsonLandingStream, "line", "landed")
    assert set(map(tuple, job.read().collect())) == {
        ("a", "integral", 2, at("2022-09-01"), at("2022-09-02")),
        ("b", "null", 1, at("2022-09-01"), at("2022-09-01")),
        (None, "bad", 2, at("2022-09-02"), at("2022-09-03")),
    }
    assert sorted(row.line_id for row in job.quarantine().collect()) == [2, 4]
