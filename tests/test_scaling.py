"""Tests for the query plan properties that the library's scalability depends on."""

from __future__ import annotations

import os
import re
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyframe import FolderWarehouse, ProfileJob, TableSource, merge, profile
from tallyframe.monitoring.baselines import clipped_moments
from tallyframe.operators import joins
from tallyframe.plans.job import read_validated_rows
from tallyframe.queries import drift, metrics, periods, requests, segments, sources
from tallyframe.session import settings
from tallyframe.storage import (
    CHECKPOINT_DIR_CONF,
    exists,
    new_checkpoint_path,
    temporary_folder,
)
from tests.helpers import sigma_clip, approx, get_executed_plan


@pytest.mark.parametrize("size", ["sf0.001", "sf0.1"])
@pytest.mark.parametrize(
    "query",
    [
        periods.yearly_line_item_profiles,
        segments.flag_and_status_profiles,
        sources.order_query_profiles,
        sources.yesterday_event_profile,
        metrics.wide_table_profiles,
    ],
)
def test_profiling_uses_one_scan_and_one_shuffle_of_partial_aggregates(
    spark, data_root, query, size
):
    plan = get_executed_plan(query(spark, f"{data_root}/{size}"))
    assert (plan.count("FileScan"), plan.count("Exchange ")) == (1, 1)
    assert re.search(r"Exchange .*\n.*HashAggregate.*partial_", plan)
    assert "Python" not in plan


@pytest.mark.parametrize(
    "query",
    [
        periods.anchored_post_profiles,
        segments.line_item_segmentations,
        metrics.json_type_counts,
        metrics.feature_histograms,
        drift.weekly_numeric_drift,
        drift.weekly_category_drift,
        drift.unusual_model_days,
    ],
)
def test_reports_scan_their_source_once(spark, data_root, query):
    assert (
        get_executed_plan(query(spark, f"{data_root}/sf0.001")).count("FileScan") == 1
    )


def test_comparisons_read_stored_profiles_on_both_join_sides(spark, data_root):
    input_files = drift.channel_comparisons(spark, f"{data_root}/sf0.001").inputFiles()
    assert input_files and not any("model_inferences" in path for path in input_files)


def test_offset_requests_push_down_date_filters(spark, data_root):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            requests.offset_request_targets(spark, f"{data_root}/sf0.001")
        )
    for time_col in requests.SCHEDULED_TABLES.values():
        assert re.search(
            rf"PushedFilters: .*GreaterThanOrEqual\({time_col},.*LessThan\({time_col},",
            plan,
        )


def test_reply_profiles_use_two_scans_and_one_join(spark, data_root):
    plan = get_executed_plan(sources.reply_profiles(spark, f"{data_root}/sf0.001"))
    assert (plan.count("FileScan"), plan.count("Join ")) == (2, 1)


@pytest.mark.parametrize(
    ("value", "scans"), [("ln(1 - share)", {2}), ("pow(1e9, share)", {4, 6, 8})]
)
def test_sigma_clipping_rescans_source_only_if_a_bound_moves_past_the_tails(
    spark, value, scans
):
    scan_count = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        scan_count.add(1)
        return batches

    df = spark.range(5000, numPartitions=1).selectExpr(
        "id / 5000 AS share", f"{value} AS x"
    )
    moments = clipped_moments(df.mapInArrow(count_scans, df.schema), [], ["x"]).first()
    inliers, iterations = sigma_clip([row.x for row in df.collect()])
    assert (moments.rounds, moments.n_kept, moments.stddev) == (
        iterations,
        len(inliers),
        approx(inliers.std(ddof=1)),
    )
    assert iterations > 5 and scan_count.value in scans


def test_unselected_metrics_and_columns_are_not_computed(spark, data_root):
    plan = get_executed_plan(metrics.integer_ranges(spark, f"{data_root}/sf0.001"))
    assert (
        "ObjectHashAggregate" not in plan
        and "var_pop" not in plan
        and "income" not in plan
    )


def test_job_repartitions_only_when_tasks_is_set(spark, data_root):
    warehouse = FolderWarehouse(spark, f"{data_root}/sf0.001")
    for tasks, expected_partitions in [(None, 1), (5, 5)]:
        job = ProfileJob(
            TableSource("events"), "ts", "org", "events", "unused", tasks=tasks
        )
        assert (
            read_validated_rows(warehouse, job)[0].rdd.getNumPartitions()
            == expected_partitions
        )


def test_profiling_does_not_modify_session_config(spark, posts):
    original_conf = spark.conf.getAll
    merge(profile(posts, "ts")).collect()
    assert spark.conf.getAll == original_conf
    assert not any("fallbackThreshold" in key for key in original_conf)


# 1,500 profiles, each over 20 strings of 32 KB: the combined sketches exceed the heap size.
LONG_TEXT_JOB = """
from pyspark.sql import SparkSession
from tallyframe import profile

rows = SparkSession.builder.getOrCreate().range(30_000, numPartitions=1).selectExpr(
    "date_add(DATE '2022-01-01', int(id % 500)) AS day",
    "id % 3 AS kind",
    "repeat(md5(string(id)), 1000) AS text",
)
profiles = profile(rows, "day", segments="kind", columns=["text"])
print(*profiles.selectExpr("sum(n)", "sum(length(frequent.sketch)) > 9e8").first())
"""


def test_many_profiles_of_long_strings_complete_with_small_heap():
    submit_args = "--master local[1] --conf spark.ui.enabled=false pyspark-shell"
    result = subprocess.run(
        [sys.executable, "-c", LONG_TEXT_JOB],
        env={
            **os.environ,
            "PYSPARK_SUBMIT_ARGS": submit_args,
            "_JAVA_OPTIONS": "-Xmx700m",
        },
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert result.stdout.split()[-2:] == ["30000", "True"], result.stderr[-2000:]


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with null keys in a third of its rows, and a lookup with one row per key."""
    key = F.when(F.col("id") % 3 > 0, F.col("id") % 5000)
    skewed_df = spark.range(120_000, numPartitions=8).select(key.alias("key"))
    return skewed_df, skewed_df.distinct().withColumn(
        "value", F.coalesce("key", F.lit(-1))
    )


def test_small_lookup_is_broadcast_to_avoid_shuffle(spark, skewed, tmp_path):
    skewed_df, lookup_df = skewed
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(
            joins.LookupJoiner(skewed_df, ["key"]).join_computed(
                lookup_df, f"{tmp_path}/table"
            )
        )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_large_lookup_join_spreads_hot_keys_across_partitions(
    spark, skewed, tmp_path, monkeypatch
):
    skewed_df, lookup_df = skewed
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    no_broadcast_or_aqe_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, no_broadcast_or_aqe_conf):
        joined_df = joins.LookupJoiner(skewed_df, ["key"]).join_computed(
            lookup_df, f"{tmp_path}/table"
        )
        matched_df = joined_df.filter(F.col("value") == F.coalesce("key", F.lit(-1)))
        counts_df = (
            matched_df.select(F.spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
        )
        partition_sizes = [row["count"] for row in counts_df.collect()]
    assert sum(partition_sizes) == 120_000 and max(partition_sizes) < 120_000 / 4


def test_aqe_splits_skewed_partition_in_join_with_aggregate(spark, skewed):
    skewed_df, lookup_df = skewed
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        joined_df = joins.join_on_keys(
            skewed_df.withColumn("payload", F.rand(0)), lookup_df, ["key"], "left"
        )
        assert "skew=true" in get_executed_plan(
            joined_df.agg(F.max("payload"), F.max("value"))
        )


def test_temporary_folders_are_created_under_checkpoint_dir(spark):
    assert new_checkpoint_path(spark, "a") != new_checkpoint_path(spark, "a")
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    with temporary_folder(spark, "a") as temp_dir:
        assert temp_dir.startswith(checkpoint_dir) and exists(spark, temp_dir)
    assert not exists(spark, temp_dir) and exists(spark, checkpoint_dir)
