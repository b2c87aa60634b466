"""Tests for published tables, per-profile files and serialization."""

from __future__ import annotations

import json
import re

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tallyframe import (
    ProfileTable,
    addressed,
    profile,
    read_profile_files,
    write_profile_files,
)
from tallyframe.operators.serialization import deserialize, serialize
from tallyframe.session import settings
from tallyframe.sinks.deliveries import DeliveryTable
from tallyframe.sinks.profile_table import PERIOD_KEY
from tests.helpers import (
    assert_same_rows,
    at,
    get_executed_plan,
    create_df,
    records,
    values_by_key,
)


@pytest.fixture
def table(spark, tmp_path):
    return ProfileTable(spark, f"{tmp_path}/profiles")


def months(df, org_id="org", dataset_id="posts"):
    return addressed(
        profile(df, "ts", "M", segments="kind", columns=["id"]), org_id, dataset_id
    )


def sizes(profiles_df):
    return values_by_key(
        profiles_df.withColumn("month", F.month("period")),
        "n",
        "month",
        "segment_values",
    )


def inject_failure(df):
    return df.filter(
        F.when(F.col(df.columns[0]).isNotNull(), F.raise_error("stop")).isNull()
    )


def test_unwritten_table_reads_as_empty(table):
    assert table.read().collect() == table.read(org_id="org").collect() == []


def test_publish_fully_overwrites_only_affected_periods(table, posts):
    table.publish(months(posts), "first")
    for _ in ("once", "repeated"):
        table.publish(months(posts.filter("id IN (2, 3)")), "second")
        assert sizes(table.read()) == {(10, ("story",)): 1, (11, ("story",)): 2}
    assert sizes(table.read(without="second")) == sizes(months(posts))


def test_latest_run_takes_precedence_despite_clock_skew(table, posts, monkeypatch):
    table.publish(months(posts), "first")
    monkeypatch.setattr("time.time_ns", lambda: 5)
    table.publish(months(posts.filter("id IN (2, 3)")), "second")
    assert sizes(table.read()) == {(10, ("story",)): 1, (11, ("story",)): 2}


def test_read_does_not_shuffle_profiles(spark, table, posts):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        table.publish(months(posts), "first")
        table.publish(months(posts, dataset_id="other"), "second")
        assert not re.search("Join|Exchange", get_executed_plan(table.read()))
        table.publish(months(posts.filter("id = 1")), "third")
        plan = get_executed_plan(table.read())
    assert "partitioning" not in plan and plan.count("FileScan") == 2


def test_covered_period_without_profiles_is_removed(table, posts):
    table.publish(months(posts), "first")
    table.publish(
        months(posts.limit(0)), "second", covers=months(posts.filter("id = 2"))
    )
    assert sizes(table.read()) == {(10, ("story",)): 1}


def test_org_id_accepts_arbitrary_strings(table, posts):
    org_ids = [
        "",
        "007",
        "..",
        "a/b=c",
        "100%",
        "a+b c",
        "Ünï 🧭",
        "*",
        "[x]",
        "数" * 300,
        "数" * 301,
    ]
    table.publish(months(posts).withColumn("org_id", F.explode(F.lit(org_ids))), "all")
    assert {row.org_id for row in table.read().collect()} == set(org_ids)
    for org_id in org_ids:
        assert [
            row.org_id
            for row in table.read(org_id=org_id, dataset_id="posts").collect()
        ] == [org_id] * 5


def test_failed_write_raises_and_preserves_previous_delivery(table, posts):
    table.publish(months(posts), "run")
    with pytest.raises(SparkRuntimeException):
        table.publish(months(inject_failure(posts.repartition(2))), "run")
    assert sizes(table.read()) == sizes(months(posts))


def test_empty_delivery_overwrites_previous_version(spark, posts, tmp_path):
    delivery_table = DeliveryTable(spark, str(tmp_path), posts.schema)
    delivery_table.deliver(posts, "a")
    delivery_table.deliver(posts.filter("id = 1"), "b")
    delivery_table.deliver(posts.limit(0), "a")
    assert [row.id for row in delivery_table.read().collect()] == [1]


def test_compaction_is_visible_only_after_commit(spark, posts, tmp_path):
    keyed_table = DeliveryTable(spark, str(tmp_path), posts.schema, key=["id"])
    keyed_table.deliver(posts, "a")
    keyed_table.deliver(posts.filter("id > 6"), "b", withdrawn=F.col("id") > 7)
    # Simulate a compaction killed after moving some files into place but before writing _SUCCESS.
    uncommitted_writer = posts.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    uncommitted_writer.parquet(f"{tmp_path}/generation-1/delivery=rewritten")
    expected = records(posts.filter("id <= 7"))
    assert_same_rows(records(keyed_table.read()), expected)
    keyed_table.rewrite()
    assert_same_rows(records(keyed_table.read()), expected)
    assert keyed_table.retired_folders() == [
        f"{tmp_path}/generation-0",
        f"{tmp_path}/generation-1",
    ]
    keyed_table.deliver(posts.filter("id > 1"), "c", withdrawn=True)
    assert [row.id for row in keyed_table.read().collect()] == [1]


def test_each_file_contains_exactly_one_complete_profile(spark, table, posts, tmp_path):
    special_chars_df = posts.withColumn(
        "kind", F.concat("kind", F.lit(' "\t\r\n\\\x00é '))
    )
    table.publish(
        addressed(
            profile(special_chars_df, "ts", "M", segments="kind"), "org", "posts"
        ),
        "run",
    )
    assert write_profile_files(table.read(), f"{tmp_path}/files") == 5
    documents = [json.loads(path.read_bytes()) for path in tmp_path.rglob("*.bin")]
    assert len({(doc["period"], *doc["segment_values"]) for doc in documents}) == 5
    assert [len(doc["columns"]) for doc in documents] == [7] * 5
    assert_same_rows(
        records(read_profile_files(spark, f"{tmp_path}/files")), records(table.read())
    )


def test_rerun_deletes_stale_files_and_preserves_unrelated_files(
    spark, posts, tmp_path
):
    (tmp_path / "notes.txt").write_text("keep")
    write_profile_files(months(posts), str(tmp_path))
    write_profile_files(months(posts, dataset_id="other"), str(tmp_path))
    write_profile_files(months(posts.filter("id < 3")), str(tmp_path))
    assert len(list(tmp_path.rglob("*.bin"))) == 2 + 5
    november_tombstone_df = months(posts.filter("id = 2")).select(*PERIOD_KEY)
    updates_df = months(posts.filter("id = 1")).unionByName(
        november_tombstone_df, allowMissingColumns=True
    )
    assert write_profile_files(updates_df, str(tmp_path)) == 1
    assert len(list(tmp_path.rglob("*.bin"))) == 1 + 5
    assert (tmp_path / "notes.txt").read_text() == "keep"
    assert read_profile_files(spark, f"{tmp_path}/absent").collect() == []


def test_serialization_is_lossless_and_ignores_row_order(spark):
    timestamp = at("0001-01-01 00:00:00.000001")
    numbers = [float("nan"), float("inf"), -float("inf"), -0.0, 5e-324, 0.1 + 0.2, None]
    rows = [
        (key, n, timestamp, x, text, {"b": None, "a": text or ""} if n % 2 else None)
        for key in (None, "", "é\n")
        for n, (x, text) in enumerate(
            zip(numbers, [None, "", "null", "🧭", '"', "\x00", "\\"])
        )
    ]
    source_df = create_df(
        spark,
        rows,
        "k string, n int, t timestamp_ntz, x double, s string, m map<string,string>",
    )
    serialized_df = serialize(source_df, ["k"])
    reordered_df = serialize(source_df.orderBy(F.desc("n")).coalesce(1), ["k"])
    assert values_by_key(serialized_df, "payload", "k") == values_by_key(
        reordered_df, "payload", "k"
    )
    deserialized_df = deserialize(
        serialized_df.select("payload"), source_df.schema, ["k"]
    ).select(*source_df.columns)

    def collect_row_reprs(df):
        return sorted(
            repr((*row[:-1], sorted((row.m or {"none": 1}).items())))
            for row in df.collect()
        )

    assert collect_row_reprs(deserialized_df) == collect_row_reprs(source_df)
