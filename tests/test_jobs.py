"""Tests for the profiling job, its options, and the jobs built on top of it."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyframe import (
    DaySource,
    FolderWarehouse,
    InvalidOption,
    NullSegments,
    ProfileJob,
    ProfileTable,
    SqlSource,
    TableSource,
    cli,
    profile,
    read_profile_files,
    run_job,
    summarize,
)
from tallyframe.plans.backfill import PUBLISHED, Backfill
from tallyframe.plans.corrections import CorrectedProfiles
from tallyframe.plans.incremental import IncrementalProfiles
from tallyframe.plans.job import JobOutcome
from tallyframe.plans.json_export import ExportOutcome, JsonExportJob
from tallyframe.plans.many_tables import publish_tables
from tallyframe.plans.options import job_from_options
from tallyframe.plans.repair import quarantine_table, repair_outputs
from tests.helpers import assert_same_rows, at, create_df, records, values_by_key

OPTIONS = {
    "date_column": "ts",
    "org_id": "org",
    "dataset_id": "posts",
    "output_path": "out",
}
YESTERDAY_OPTIONS = {
    "input_mode": "OFFSET",
    "input_offset": "-1",
    "offset_table": "lake:raw.posts",
}


@pytest.fixture
def warehouse(spark, posts, tmp_path):
    posts.write.parquet(f"{tmp_path}/lake/posts.parquet")
    return FolderWarehouse(spark, f"{tmp_path}/lake")


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def table(spark, out):
    return ProfileTable(spark, f"{out}/profiles")


@pytest.fixture
def job(out):
    return ProfileJob(
        TableSource("lake.raw.posts"), "ts", "org", "posts", f"{out}/files"
    )


def rows_per_day(profiles):
    id_profiles = profiles.filter("column_name = 'id'").withColumn(
        "day", F.day("period")
    )
    return values_by_key(id_profiles, "n", "day")


def file_counts(folder):
    return len(list(folder.rglob("*.bin"))), len(list(folder.rglob("*.parquet")))


@pytest.mark.parametrize(
    ("options", "source"),
    [
        (
            {"input_mode": "SQL", "input_sql": "select 1", "input_offset": "x"},
            SqlSource("select 1"),
        ),
        (
            {"input_mode": "TABLE", "input_table": "lake:raw.posts"},
            TableSource("lake:raw.posts"),
        ),
        (
            {**YESTERDAY_OPTIONS, "today_override": "2022-11-02"},
            DaySource("lake:raw.posts", -1, "UTC", date(2022, 11, 2)),
        ),
    ],
)
def test_input_mode_selects_source(options, source):
    job = job_from_options({**OPTIONS, **options, "frequency": None})
    assert (job.source, job.frequency) == (source, "D")


@pytest.mark.parametrize(
    ("options", "reason"),
    [
        ({**YESTERDAY_OPTIONS, "org_id": None}, "missing_option"),
        ({"input_mode": "sql"}, "unknown_mode"),
        ({"input_mode": "SQL"}, "missing_sql"),
        ({"input_mode": "TABLE"}, "bad_table"),
        ({"input_mode": "OFFSET"}, "missing_offset"),
        ({**YESTERDAY_OPTIONS, "offset_table": None}, "bad_table"),
        ({**YESTERDAY_OPTIONS, "offset_timezone": "Nowhere/City"}, "unknown_zone"),
        ({**YESTERDAY_OPTIONS, "frequency": "W"}, "not_daily"),
        ({**YESTERDAY_OPTIONS, "today_override": "2022-02-30"}, "bad_today"),
        ({**YESTERDAY_OPTIONS, "today_override": "20221102"}, "bad_today"),
        ({**YESTERDAY_OPTIONS, "input_offset": "-1.5"}, "bad_offset"),
        ({**YESTERDAY_OPTIONS, "input_offset": "-99999999999"}, "bad_offset"),
        ({**YESTERDAY_OPTIONS, "segment_columns": "a,,b"}, "bad_segments"),
        (
            {"input_mode": "TABLE", "input_table": "t", "frequency": "X"},
            "unknown_frequency",
        ),
    ],
)
def test_rejects_invalid_options_without_spark(options, reason):
    with pytest.raises(InvalidOption) as exc_info:
        job_from_options({**OPTIONS, **options})
    assert exc_info.value.reason == reason


def test_job_writes_both_outputs_idempotently(
    spark, warehouse, job, table, out, caplog
):
    assert run_job(warehouse, job, table) == JobOutcome(profiles=4, rows_without_time=1)
    assert "1 rows have no time in ts" in caplog.text
    initial_counts = file_counts(out)
    run_job(warehouse, job, table)
    assert file_counts(out) == initial_counts and initial_counts[0] == 4
    published = records(table.read(org_id="org", dataset_id="posts"))
    assert rows_per_day(table.read()) == {31: 1, 1: 5, 6: 1, 7: 1}
    assert all(dict(row["metadata"])["integration"] == "spark" for row in published)
    assert_same_rows(records(read_profile_files(spark, job.output_path)), published)


def test_rerun_with_only_null_timestamps_deletes_previous_output(
    warehouse, job, table, out
):
    run_job(warehouse, replace(job, run_name="nightly"), table)
    null_ts_job = replace(
        job, source=SqlSource("SELECT * FROM posts WHERE id = 9"), run_name="nightly"
    )
    assert run_job(warehouse, null_ts_job, table) == JobOutcome(
        profiles=0, rows_without_time=1
    )
    assert table.read().isEmpty() and file_counts(out)[0] == 0


def test_overlapping_runs_keep_outputs_consistent(spark, warehouse, job, table, out):
    def make_nightly_job(condition):
        source = SqlSource(f"SELECT id, ts FROM Lake.raw.POSTS WHERE {condition}")
        return replace(job, source=source, run_name="nightly")

    single_day_job = replace(
        job, source=DaySource("posts", -1, today=date(2022, 11, 2))
    )
    for current_job, expected in [
        (job, {31: 1, 1: 5, 6: 1, 7: 1}),
        (make_nightly_job("id IN (2, 7, 8)"), {31: 1, 1: 1, 6: 1, 7: 1}),
        (single_day_job, {31: 1, 1: 5, 6: 1, 7: 1}),
        (make_nightly_job("id = 8"), {31: 1, 1: 5, 7: 1}),
    ]:
        run_job(warehouse, current_job, table)
        published = table.read()
        assert rows_per_day(published) == expected and file_counts(out)[0] == len(
            expected
        )
        assert_same_rows(
            records(read_profile_files(spark, job.output_path)), records(published)
        )


def test_repair_restores_each_output_from_the_other(
    spark, posts, warehouse, job, table, out
):
    def read_files():
        return {path: path.read_bytes() for path in (out / "files").rglob("*.bin")}

    def run_repair():
        actions = repair_outputs(pruned_warehouse, job, table, f"{out}/quarantine")
        return values_by_key(
            actions.withColumn("day", F.day("period")), "repair_action", "day"
        )

    run_job(warehouse, job, table)
    published = records(table.read())
    originals = read_files()
    table.rewrite(lambda df: df.filter("day(period) NOT IN (1, 7)"))
    truncated = {
        path: data[:99] for path, data in originals.items() if path.match("*-0[67]T*/*")
    }
    for path, data in truncated.items():
        path.write_bytes(data)
    mtimes = {path: path.stat().st_mtime_ns for path in originals}
    # The source now only has rows for the day that has no intact copy in either output.
    posts.filter("id = 8").write.parquet(f"{out}/later/posts.parquet")
    pruned_warehouse = FolderWarehouse(spark, f"{out}/later")

    assert run_repair() == {
        31: "intact",
        1: "republished",
        6: "rewritten",
        7: "reprofiled",
    }
    assert_same_rows(records(table.read()), published)
    assert read_files() == originals
    assert {
        path for path in originals if path.stat().st_mtime_ns != mtimes[path]
    } == truncated.keys()
    quarantined = quarantine_table(spark, f"{out}/quarantine").read().collect()
    assert sorted(row.payload for row in quarantined) == sorted(truncated.values())
    assert {row.reason for row in quarantined} == {"cut_off"}
    all_paths = set(out.rglob("*"))
    assert set(run_repair().values()) == {"intact"} and set(out.rglob("*")) == all_paths


def test_rejected_job_writes_nothing(warehouse, job, table, out):
    with pytest.raises(NullSegments, match="'kind'"):
        run_job(warehouse, replace(job, segments="kind, dead"), table)
    for options in (
        {"segments": "nope"},
        {"date_column": "nope"},
        {"source": TableSource("nope")},
    ):
        with pytest.raises(InvalidOption):
            run_job(warehouse, replace(job, **options), table)
    with pytest.raises(InvalidOption):
        publish_tables(warehouse, {"posts": "ts", "nope": "ts"}, "Y", table, "org")
    assert not out.exists()
    lenient_job = replace(
        job, frequency="Y", segments="kind, dead", keep_null_segments=True
    )
    assert run_job(warehouse, lenient_job, table).profiles == 6


def test_daily_runs_accumulate_and_skip_empty_days(warehouse, job, table, out):
    for today, profile_count in [(2, 1), (3, 0), (8, 1)]:
        daily_job = replace(
            job, source=DaySource("posts", -1, today=date(2022, 11, today))
        )
        assert run_job(warehouse, daily_job, table) == JobOutcome(profile_count, 0)
    assert rows_per_day(table.read()) == {1: 5, 7: 1}
    assert file_counts(out)[0] == 2


def test_interrupted_backfill_resumes_from_checkpoint(
    spark, warehouse, job, table, out
):
    daily_job = replace(job, source=DaySource("posts", -1, today=date(2022, 11, 8)))

    def make_backfill():
        return Backfill(
            warehouse,
            daily_job,
            range(-8, 0),
            table,
            f"{out}/progress",
            days_per_step=4,
        )

    steps = make_backfill().steps()
    assert [next(steps).stage for _ in range(3)][-1] == PUBLISHED
    initial_files = set(out.rglob("*.bin"))
    assert len(initial_files) == 2 and len(rows_per_day(table.read())) == 4
    assert make_backfill().run() == [date(2022, 11, day) for day in (4, 5, 6, 7)]
    assert initial_files < set(out.rglob("*.bin"))
    assert make_backfill().run() == []
    run_job(warehouse, daily_job, table)
    expected = {31: 1, 1: 5, 6: 1, 7: 1}
    assert rows_per_day(table.read()) == expected
    assert rows_per_day(read_profile_files(spark, job.output_path)) == expected


def test_command_line(warehouse, table, out, capsys):
    args = f"""
        --input-mode OFFSET --offset-table lake.raw.posts --input-offset -1 --date-column ts
        --today-override 2022-11-02 --org-id org --dataset-id posts --output-path {out}/files
        --profile-table {table.path} --warehouse {warehouse.folder}
    """.split()
    assert cli.main([*args, "--frequency", "Y"]) == cli.EXIT_INVALID_INPUT
    assert "frequency D" in capsys.readouterr().err
    assert cli.main(args) == 0
    assert rows_per_day(table.read()) == {1: 5}
    assert cli.main([*args, "--backfill-days", "3"]) == 0
    assert rows_per_day(table.read()) == {31: 1, 1: 5}
    local_day_args = [
        "--local-day",
        "--offset-timezone",
        "Asia/Tokyo",
        "--columns",
        "id",
    ]
    assert cli.main([*args, *local_day_args]) == 0
    assert rows_per_day(table.read()) == {31: 1, 1: 4}


def test_retried_batch_is_counted_once(spark, posts, tmp_path):
    store = IncrementalProfiles(spark, str(tmp_path), "ts", "W", segments="kind")
    store.add("1", posts.filter("id < 4"))
    store.settle()
    store.add("2", posts)
    store.add("2", posts.filter("id >= 4"))
    expected = records(summarize(profile(posts, "ts", "W", segments="kind")))
    for _ in ("settled once", "settled twice"):
        store.add("1", posts.filter("id < 4"))
        assert_same_rows(records(summarize(store.read())), expected)
        store.settle()


def test_corrections_replace_only_affected_days(spark, table, out, monkeypatch):
    versions = [
        (1, 1, 1),
        (2, 1, 2),
        (3, 1, 3),
        (3, 2, 4),
        (4, 1, 5),
        (2, 3, 5),
        (2, 3, 5),
        (5, 3, 6),
    ]
    rows = [(key, load, at(f"2022-11-0{day}")) for key, load, day in versions]
    rows = create_df(spark, rows, "id int, load int, ts timestamp_ntz")
    store = CorrectedProfiles(
        table, f"{out}/versions", "org", "posts", "id", ["load"], "ts", ["id"]
    )
    store.take_in(rows.filter("load < 3"), "first")
    assert rows_per_day(table.read()) == {1: 1, 2: 1, 4: 1, 5: 1}
    initial_files = set((out / "versions").rglob("*.parquet"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(table, "publish", lambda *_, **__: 1 / 0)
        store.take_in(rows.filter("load = 3"), "second")
    store.take_in(rows.filter("load = 3"), "second")
    assert rows_per_day(table.read()) == {1: 1, 4: 1, 5: 2, 6: 1}
    assert rows_per_day(table.delivered(["second"])) == {5: 2, 6: 1}
    all_files = set((out / "versions").rglob("*.parquet"))
    appended_df = spark.read.parquet(*map(str, all_files - initial_files))
    assert initial_files < all_files and sorted(
        row.id for row in appended_df.collect()
    ) == [2, 2, 5]
    store.take_in(rows.filter("id = 3 AND load = 1"), "outdated")
    assert rows_per_day(table.delivered(["outdated"])) == {4: 1}


def test_json_export_job_quarantines_bad_lines(spark, table, tmp_path, out):
    # Synthetic input: the last three lines are malformed.
    lines = ['{"id":1,"ts":"2022-11-01 10:00:00"}'] * 2 + [
        '{"id":2}',
        '{"id":"3"}',
        ' {"id":',
        "",
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.json").write_text("\n".join(lines) + "\n")
    schema = StructType.fromDDL("id bigint, ts timestamp_ntz")
    job = JsonExportJob(f"{tmp_path}/in", schema, "ts", "org", "exports", f"{out}/bad")
    for _ in range(2):
        assert job.run(table) == ExportOutcome(bad_lines=3, lines_without_time=1)
    assert rows_per_day(table.read()) == {1: 2}
    assert values_by_key(
        job.quarantine(spark).read(), "reason", "file_name", "raw_line"
    ) == {
        ("a.json", '{"id":"3"}'): "wrong_type:id",
        ("a.json", ' {"id":'): "not_one_object",
        ("a.json", ""): "not_one_object",
    }
