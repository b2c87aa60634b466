"""Tests for validating and running a table of profiling requests."""

from __future__ import annotations

from datetime import date
from unittest.mock import patch

from tallyframe import DaySource, FolderWarehouse, ProfileTable, read_profile_files
from tallyframe.operators.profiling import profile
from tallyframe.plans.request_runs import run_requests
from tallyframe.plans.requests import resolve_target_days, validate_requests
from tallyframe.queries.reporting import full_report
from tallyframe.sources.selectors import zone_names
from tests.helpers import (
    assert_same_rows,
    at,
    create_df,
    rows_by_key,
    records,
    values_by_key,
)

VALID_REQUEST = {
    "input_mode": "OFFSET",
    "input_sql": None,
    "input_table": None,
    "input_offset": "-1",
    "offset_table": "lake:raw.posts",
    "offset_timezone": None,
    "today_override": None,
    "date_column": "ts",
    "frequency": None,
    "segment_columns": None,
    "org_id": "org",
    "dataset_id": "model",
    "output_path": "../out",
}
TABLE_MODE_OPTIONS = {"input_mode": "TABLE", "input_table": "lake.raw.posts"}


def requests(spark, overrides):
    rows = [
        (
            request_id,
            at("2022-11-02 23:30"),
            *{**VALID_REQUEST, "dataset_id": f"m{request_id}", **override}.values(),
        )
        for request_id, override in enumerate(overrides)
    ]
    options_ddl = ", ".join(f"{name} string" for name in VALID_REQUEST)
    return create_df(
        spark, rows, f"request_id bigint, submitted_at timestamp_ntz, {options_ddl}"
    )


def test_validation_reports_first_failed_check(spark):
    cases = [
        ({"segment_columns": "\ta , B,b "}, "ok"),
        ({**TABLE_MODE_OPTIONS, "input_offset": "junk", "org_id": ""}, "ok"),
        ({"input_mode": "sql", "output_path": None}, "missing_option"),
        ({"input_offset": None, "offset_table": None}, "missing_offset"),
        ({"offset_table": "a.b.c.d", "offset_timezone": "x"}, "bad_table"),
        ({"offset_timezone": "utc", "frequency": "W"}, "unknown_zone"),
        ({"offset_timezone": "+01:00"}, "unknown_zone"),
        ({"frequency": "d", "today_override": "x"}, "not_daily"),
        ({"today_override": "2022-11-02 ", "input_offset": "x"}, "bad_today"),
        ({"input_offset": "-1\n", "segment_columns": ""}, "bad_offset"),
        ({"segment_columns": "a,"}, "bad_segments"),
    ]
    results = rows_by_key(
        validate_requests(requests(spark, [override for override, _ in cases])),
        "request_id",
    )
    for request_id, (override, expected_verdict) in enumerate(cases):
        assert results[request_id].verdict == expected_verdict, override
    assert [results[request_id].segment_name for request_id in range(3)] == [
        "a,B,b",
        "__all__",
        None,
    ]


def test_resolved_target_day_matches_day_source_in_every_timezone(spark):
    cases = [
        (zone, today)
        for zone in sorted(zone_names())
        for today in ("2022-01-15", "2022-07-15")
    ]
    requests_df = requests(
        spark,
        [{"offset_timezone": zone, "today_override": today} for zone, today in cases],
    )
    assert values_by_key(
        resolve_target_days(requests_df.repartition(2)), "target_day", "request_id"
    ) == {
        request_id: DaySource("t", -1, zone, date.fromisoformat(today)).day
        for request_id, (zone, today) in enumerate(cases)
    }


def test_each_request_gets_its_own_outcome_and_destination(spark, posts, tmp_path):
    posts.write.parquet(f"{tmp_path}/lake/posts.parquet")
    table = ProfileTable(spark, f"{tmp_path}/profiles")
    cases = [
        ({}, ("done", None, 1)),
        ({"input_offset": "+1"}, ("done", None, 0)),
        ({"segment_columns": "kind,dead"}, ("failed", "null_segments", 0)),
        ({"segment_columns": "kind,dead", "input_offset": "-2"}, ("done", None, 1)),
        (TABLE_MODE_OPTIONS, ("done", None, 4)),
        ({**TABLE_MODE_OPTIONS, "frequency": "W"}, ("done", None, 2)),
        ({**TABLE_MODE_OPTIONS, "frequency": "X"}, ("failed", "unknown_frequency", 0)),
        (
            {**TABLE_MODE_OPTIONS, "date_column": "nope"},
            ("failed", "unknown_column", 0),
        ),
        (
            {"input_mode": "SQL", "input_sql": "SELECT ts, int(title) FROM posts"},
            ("failed", "spark_error", 0),
        ),
        ({"input_mode": "STREAM"}, ("refused", "unknown_mode", 0)),
    ]
    warehouse = FolderWarehouse(spark, f"{tmp_path}/lake")
    requests_df = requests(spark, [override for override, _ in cases])
    outcomes_df = run_requests(warehouse, requests_df, table, f"{tmp_path}/files")
    outcomes = outcomes_df.orderBy("request_id").collect()
    assert [tuple(row[1:4]) for row in outcomes] == [expected for _, expected in cases]
    assert [row.rows_without_time for row in outcomes] == [0, 0, 0, 0, 1, 1, 0, 0, 0, 0]
    row_counts_df = (
        table.read().filter("column_name = 'id'").groupBy("dataset_id", "freq").sum("n")
    )
    assert set(map(tuple, row_counts_df.collect())) == {
        ("m0", "D", 5),
        ("m3", "D", 1),
        ("m4", "D", 8),
        ("m5", "W", 8),
    }
    assert_same_rows(
        records(read_profile_files(spark, f"{tmp_path}/files")), records(table.read())
    )
    assert not (tmp_path / "out").exists()


def test_destination_failure_is_isolated_and_empty_rerun_deletes_profiles(
    spark, posts, tmp_path
):
    table = ProfileTable(spark, f"{tmp_path}/profiles")
    output_dir = tmp_path / "files"
    output_dir.mkdir()
    (output_dir / "output_path=blocked").write_text(
        "a file where the request needs a folder"
    )
    base_options = {**TABLE_MODE_OPTIONS, "dataset_id": "数据集" * 40}
    sql_options = {
        **base_options,
        "input_mode": "SQL",
        "input_sql": "SELECT * FROM posts WHERE id = 2",
    }
    requests_df = requests(
        spark,
        [base_options, {**TABLE_MODE_OPTIONS, "output_path": "blocked"}, sql_options],
    )

    def run_and_collect_outcomes(source_df, warehouse_dir):
        source_df.write.parquet(f"{tmp_path}/{warehouse_dir}/posts.parquet")
        warehouse = FolderWarehouse(spark, f"{tmp_path}/{warehouse_dir}")
        outcomes_df = run_requests(
            warehouse, requests_df, table, str(output_dir)
        ).orderBy("request_id")
        return [(row.status, row.profiles) for row in outcomes_df.collect()]

    assert run_and_collect_outcomes(posts, "full") == [
        ("done", 4),
        ("failed", 0),
        ("done", 1),
    ]
    published_df = table.read(org_id="org", dataset_id=base_options["dataset_id"])
    assert [row.n for row in published_df.filter("column_name = 'id'").collect()] == [
        1
    ] * 4
    assert_same_rows(
        records(read_profile_files(spark, str(output_dir))), records(published_df)
    )
    assert (
        run_and_collect_outcomes(posts.filter("ts IS NULL"), "untimed")[::2]
        == [("done", 0)] * 2
    )
    assert table.read().isEmpty() and not list(output_dir.rglob("*.bin"))


def test_requests_share_one_pass_over_a_table_with_many_rows_per_profile(
    spark, tmp_path
):
    posts_df = spark.range(6000).selectExpr(
        "timestamp_ntz '2022-10-31 22:30:00' + nullif(id % 5, 4) * INTERVAL 1 HOUR AS ts",
        "get(array('story', 'job'), int(id % 3)) AS kind",
        "id % 2 = 0 AS dead",
        "id % 71 AS author",
    )
    posts_df.write.parquet(f"{tmp_path}/lake/posts.parquet")
    unfiltered_options = {"input_mode": "SQL", "input_sql": "select *  FROM posts;"}
    filtered_options = {
        "input_mode": "SQL",
        "input_sql": "SELECT * FROM posts WHERE dead",
    }
    cases = [
        (TABLE_MODE_OPTIONS, posts_df, "H", None),
        (unfiltered_options, posts_df, "H", None),
        (unfiltered_options, posts_df, "W", "kind"),
        (TABLE_MODE_OPTIONS, posts_df, "M", "kind"),
        (TABLE_MODE_OPTIONS, posts_df, "Y", "dead"),
        (TABLE_MODE_OPTIONS, posts_df, "Y", "author"),
        (filtered_options, posts_df.filter("dead"), "H", None),
    ]
    overrides = [
        {**options, "frequency": freq, "segment_columns": segments}
        for options, _, freq, segments in cases
    ]
    overrides += [
        {**TABLE_MODE_OPTIONS, "segment_columns": segments}
        for segments in ("kind,dead", "nope")
    ]
    warehouse = FolderWarehouse(spark, f"{tmp_path}/lake")
    table = ProfileTable(spark, f"{tmp_path}/profiles")
    output_dir = f"{tmp_path}/files"
    with patch("tallyframe.operators.fanout.profile", wraps=profile) as profile_spy:
        outcomes = rows_by_key(
            run_requests(warehouse, requests(spark, overrides), table, output_dir),
            "request_id",
        )
    # One pass is shared; the high-cardinality author segmentation and the filtered query each need their own.
    assert profile_spy.call_count == 3
    assert [outcomes[7].reason, outcomes[8].reason] == [
        "null_segments",
        "unknown_column",
    ]

    def collect_report(profiles_df):
        keys = ("freq", "period", "segment_name", "segment_values", "column_name")
        return records(full_report(profiles_df, *keys).drop("median"))

    for request_id, (_, source_df, freq, segments) in enumerate(cases):
        published_df = table.read(org_id="org", dataset_id=f"m{request_id}")
        assert_same_rows(
            collect_report(published_df),
            collect_report(profile(source_df, "ts", freq, segments=segments)),
        )
        assert (
            outcomes[request_id].rows_without_time
            == source_df.filter("ts IS NULL").count()
        )
    assert_same_rows(
        records(read_profile_files(spark, output_dir)), records(table.read())
    )
