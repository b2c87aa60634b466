"""Full-table tests of streams, stores and jobs against expected results computed row by row in Python."""

from __future__ import annotations

import calendar
import json
import math
import statistics
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyframe import FolderWarehouse, ProfileTable, merge, profile
from tallyframe.monitoring.suggestions import as_rules
from tallyframe.operators.partials import PROFILE_KEY
from tallyframe.plans.compaction import PartialStore
from tallyframe.plans.json_export import ExportOutcome, JsonExportJob
from tallyframe.plans.request_runs import run_requests
from tallyframe.queries import jobs, quality
from tallyframe.queries.reporting import MODEL_KEY, full_report, load, segment
from tallyframe.queries.sql_parts import period_sql
from tallyframe.sources.files import export_files, read_files, read_file_stream
from tallyframe.streaming.alerts import RuleAlertStream
from tallyframe.streaming.json_landing import JsonLandingStream
from tallyframe.streaming.partials import ALL_TIME_KEY, PartialMergeStream
from tallyframe.streaming.profiles import ClosedPeriodStream, ProfileStream
from tests.helpers import (
    assert_full_profiles,
    assert_same_rows,
    at,
    finite_values,
    collect_grouped_values,
    rows_by_key,
    open_tables,
    records,
    values_by_key,
)
from tests.pooling import expected_pooled_moments

TIMED_REQUESTS = "model_inferences WHERE event_time IS NOT NULL"
JSON_TYPE_CLASSES = {
    int: "integral",
    float: "fractional",
    bool: "boolean",
    str: "string",
}


@pytest.fixture
def streamed(spark, tables, tmp_path):
    """Run a streaming job on a table split by hash into two batches, restarting between them."""

    def run(table_name, job_class, *args, **options):
        source_df = load(spark, tables, table_name)
        landing_path = f"{tmp_path}/landing"
        for bucket in (0, 1):
            batch_df = source_df.where(
                F.pmod(F.hash("_metadata.row_index"), 2) == bucket
            )
            batch_df.write.mode("append").parquet(landing_path)
            stream_df = read_file_stream(
                spark, landing_path, "parquet", source_df.schema
            )
            job = job_class(stream_df, f"{tmp_path}/job", *args, **options)
            job.catch_up(state_partitions=4)
        return job

    return run


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def test_profile_stream_deduplicates_requests_and_preserves_sketches(streamed, db):
    columns = ["age", "income", "channel"]
    options = {
        "segments": "device",
        "columns": columns,
        "by": MODEL_KEY,
        "unique_by": ["inference_id"],
    }
    profiles_df = streamed(
        "model_inferences", ProfileStream, "event_time", "M", **options
    ).read()
    keys = {name: name for name in (*MODEL_KEY, "device")} | {
        "period": period_sql("event_time", "M")
    }
    report_df = full_report(
        profiles_df, *MODEL_KEY, segment(0, "device"), "period", "column_name"
    )
    deduplicated_sql = f"(SELECT DISTINCT ON (inference_id) * FROM {TIMED_REQUESTS})"
    assert_full_profiles(report_df, db, deduplicated_sql, keys, ", ".join(columns))


def test_closed_period_stream_profiles_only_on_time_rows(streamed, db, tables):
    time_columns = ("event_time", "received_at")
    job = streamed(
        "model_inferences", ClosedPeriodStream, *time_columns, columns=["score"]
    )
    hour_sql = period_sql("event_time", "H")
    on_time_sql = f"{TIMED_REQUESTS} AND received_at < {hour_sql} + INTERVAL 3 HOUR"
    report_df = full_report(job.read().where("n > 0"), "period", "column_name")
    assert_full_profiles(report_df, db, on_time_sql, {"period": hour_sql}, "score")
    late_count = len(db.sql(f"FROM {TIMED_REQUESTS}")) - len(
        db.sql(f"FROM {on_time_sql}")
    )
    assert (
        job.late_rows().count()
        == job.read().agg(F.sum("late_rows")).first()[0]
        == late_count
        > 0
    )


def test_open_alerts_match_breaches_of_full_day_metrics(spark, streamed, db, tables):
    rules_df = load(spark, tables, "column_rules")
    alerts_df = streamed(
        "model_inferences", RuleAlertStream, "event_time", rules_df
    ).read()
    groups, type_classes = collect_grouped_values(
        db, TIMED_REQUESTS, [*MODEL_KEY, period_sql("event_time", "D")]
    )
    rules_by_column, expected = defaultdict(list), {}
    for rule in rules_df.collect():
        if type_classes.get(rule.column_name) in ("integral", "fractional"):
            rules_by_column[rule.org_id, rule.dataset_id, rule.column_name].append(rule)
    for (org, dataset, day, name), values in groups.items():
        for rule in rules_by_column[org, dataset, name]:
            metrics = {"null_fraction": values.count(None) / len(values)}
            if numbers := finite_values(values):
                metrics.update(
                    min=min(numbers), max=max(numbers), mean=statistics.mean(numbers)
                )
            observed = metrics.get(rule.metric, math.nan)
            if rule.low_bound is not None and observed < rule.low_bound:
                expected[rule.rule_id, day] = "low"
            elif rule.high_bound is not None and observed > rule.high_bound:
                expected[rule.rule_id, day] = "high"
    assert (
        expected and values_by_key(alerts_df, "breach", "rule_id", "period") == expected
    )


def parse_export_lines(tables):
    """Yield each export line as a dict, or None if it is not a valid JSON object."""
    for row in read_table_rows(tables, "export_lines"):
        try:
            value = json.loads(row["raw_line"] or "")
        except ValueError:
            value = None
        yield value if isinstance(value, dict) else None


def test_json_landing_type_counts_match_python_parser(streamed, tables):
    expected = Counter()
    for record in parse_export_lines(tables):
        expected.update([(None, "bad")] * (record is None))
        for key, value in (record or {}).items():
            expected[
                key,
                (
                    "null"
                    if value is None
                    else JSON_TYPE_CLASSES.get(type(value), "object")
                ),
            ] += 1
    job = streamed("export_lines", JsonLandingStream, "raw_line", "landed_at")
    assert values_by_key(job.read(), "n", "column_name", "type_class") == expected
    assert job.quarantine().count() == expected[None, "bad"]


def test_json_export_profile_excludes_records_with_type_mismatches(
    spark, tables, tmp_path
):
    def get_date_or_skip_reason(record):
        if record is None or type(record.get("score")) not in (int, type(None)):
            return "bad"
        if record.get("ts") is None:
            return "untimed"
        try:
            return datetime.strptime(record["ts"], "%Y-%m-%d %H:%M:%S").date()
        except (TypeError, ValueError):
            return "bad"

    lines_df = load(spark, tables, "export_lines").select(
        F.translate("raw_line", "\r\n", "\t\t")
    )
    lines_df.write.text(f"{tmp_path}/in")
    schema = StructType.fromDDL("score bigint, ts timestamp_ntz")
    table = ProfileTable(spark, f"{tmp_path}/profiles")
    job = JsonExportJob(
        f"{tmp_path}/in", schema, "ts", "org", "exports", f"{tmp_path}/bad"
    )
    expected_counts = Counter(map(get_date_or_skip_reason, parse_export_lines(tables)))
    assert job.run(table) == ExportOutcome(
        expected_counts.pop("bad"), expected_counts.pop("untimed")
    )
    scores_df = (
        table.read()
        .where("column_name = 'score'")
        .withColumn("day", F.to_date("period"))
    )
    assert values_by_key(scores_df, "n", "day") == expected_counts


def assert_matches_pooled_uploads(
    merged_df, tables, keys, relabel=lambda upload: upload
):
    uploads = read_table_rows(tables, "partial_profiles")
    latest_attempts = Counter()
    groups = defaultdict(list)
    for upload in uploads:
        latest_attempts[upload["batch_id"]] = max(
            latest_attempts[upload["batch_id"]], upload["attempt"]
        )
    for upload in uploads:
        if upload["attempt"] == latest_attempts[upload["batch_id"]]:
            groups[tuple(map(relabel(upload).get, keys))].append(upload)
    actual = rows_by_key(merged_df, *keys)
    stat_columns = ("mean", "m2", "min_value", "max_value")
    assert actual.keys() == groups.keys()
    for key, rows in groups.items():
        valid_rows = [
            x
            for x in rows
            if x["n_finite"] and len(finite_values(map(x.get, stat_columns))) == 4
        ]
        partial_moments = [(x["n_finite"], x["mean"], x["m2"]) for x in valid_rows]
        assert actual[key].n == sum(x["n"] for x in rows)
        assert actual[key].min_value == min(
            (x["min_value"] for x in valid_rows), default=None
        )
        expected_moments = (
            expected_pooled_moments(partial_moments)
            if partial_moments
            else (None, None)
        )
        assert (actual[key].mean, actual[key].m2) == expected_moments


def test_partial_merge_stream_matches_exact_pooled_moments(streamed, tables):
    merged_df = streamed("partial_profiles", PartialMergeStream).read()
    assert_matches_pooled_uploads(merged_df, tables, ALL_TIME_KEY)


def test_compacted_store_matches_exact_pooled_moments_after_restart(
    spark, tables, tmp_path
):
    def assign_compacted_period(upload):
        day = upload["period"]
        month_end = datetime(
            day.year, day.month, calendar.monthrange(day.year, day.month)[1]
        )
        should_compact = upload["freq"] == "D" and day < at("2022-10-01")
        return upload | {"freq": "M", "period": month_end} if should_compact else upload

    uploads_df = load(spark, tables, "partial_profiles")
    store = PartialStore(spark, str(tmp_path), uploads_df.schema)
    for _ in ("run", "restart"):
        store.add(uploads_df, "copy")
        store.compact(at("2022-10-01").date())
    assert_matches_pooled_uploads(
        store.read(), tables, (*PROFILE_KEY, "column_name"), assign_compacted_period
    )


@pytest.mark.parametrize("file_format", ["csv", "json", "orc"])
def test_export_round_trip_preserves_all_rows(spark, tables, tmp_path, file_format):
    comments_df = load(spark, tables, "forum_comments")
    export_files(comments_df, f"{tmp_path}/export", file_format)
    reloaded_df = read_files(
        spark, f"{tmp_path}/export", file_format, comments_df.schema
    )
    assert_same_rows(records(reloaded_df), read_table_rows(tables, "forum_comments"))


def test_merge_handles_type_widening_and_added_column(spark, tables, db):
    requests_df = load(spark, tables, "model_inferences")
    old_df = requests_df.where("inference_id % 2 = 0").select("event_time", "age")
    new_df = requests_df.where("inference_id % 2 != 0").selectExpr(
        "event_time", "bigint(age)", "channel"
    )
    merged_df = merge(
        profile(old_df, "event_time", "M"), profile(new_df, "event_time", "M")
    )
    report_df = full_report(merged_df, "period", "column_name")
    month_sql = period_sql("event_time", "M")
    for name, predicate in [("age", "true"), ("channel", "inference_id % 2 != 0")]:
        column_report_df = report_df.where(F.col("column_name") == name)
        assert_full_profiles(
            column_report_df,
            db,
            f"{TIMED_REQUESTS} AND {predicate}",
            {"period": month_sql},
            name,
        )


def test_overlapping_runs_keep_latest_profile_per_day(spark, tables):
    comments = [
        row for row in read_table_rows(tables, "forum_comments") if row["time_ts"]
    ]
    early_comments = [row for row in comments if row["time_ts"] < at("2022-08-01")]
    recent_comments = [row for row in comments if row["time_ts"] >= at("2022-10-01")]
    latest_rows_by_day = {}
    for run_rows in (
        comments,
        [row for row in recent_comments if row["ranking"] is not None],
        [
            row
            for row in comments
            if at("2022-11-01") <= row["time_ts"] < at("2022-11-02")
        ],
        [
            {name: row[name] for name in ("id", "time_ts", "ranking")}
            for row in early_comments
        ],
    ):
        run_rows_by_day = defaultdict(list)
        for row in run_rows:
            run_rows_by_day[at(str(row["time_ts"].date()))].append(row)
        latest_rows_by_day |= run_rows_by_day
    report_df = jobs.overlapping_comment_runs(spark, tables)
    actual = rows_by_key(report_df, "stored_in", "period", "column_name")
    assert all(
        row[1:] == actual[("table", *key[1:])][1:] for key, row in actual.items()
    )
    assert {key: (row.n, row.null_count) for key, row in actual.items()} == {
        (output, day, name): (len(rows), sum(row[name] is None for row in rows))
        for output in ("table", "files")
        for day, rows in latest_rows_by_day.items()
        for name in rows[0]
    }


def test_suggested_rules_get_unused_ids(spark, tables):
    suggestions_df = quality.suggested_rules(spark, tables)
    rules_df = load(spark, tables, "column_rules")
    combined_df = rules_df.union(as_rules(suggestions_df, rules_df))
    assert combined_df.dtypes == rules_df.dtypes
    assert (
        len(rows_by_key(combined_df, "rule_id"))
        == rules_df.count() + suggestions_df.count()
    )


def expected_run(db, request):
    """Return the sorted row counts per profile and the number of rows with a null timestamp.

    Return None if there are multiple segment columns and any of them contains a null.
    """
    table_name = (
        request["offset_table" if request["input_mode"] == "OFFSET" else "input_table"]
        or ""
    )
    is_query = request["input_mode"] == "SQL"
    segments = [
        name.strip() for name in (request["segment_columns"] or "").split(",") if name
    ]
    source = db.sql(
        request["input_sql"] if is_query else f"FROM {table_name.rpartition('.')[2]}"
    )
    input_pdf = source.select(
        ", ".join([f"{request['date_column']} AS time", *segments])
    ).df()
    if request["input_mode"] == "OFFSET":
        today = pd.Timestamp(
            request["today_override"] or request["submitted_at"].date(), tz="UTC"
        )
        base_date = today.tz_convert(request["offset_timezone"] or "UTC").date()
        input_pdf = input_pdf[
            input_pdf.time.dt.date
            == base_date + timedelta(int(request["input_offset"]))
        ]
    if len(segments) > 1 and input_pdf[segments].isna().any(axis=None):
        return None
    timestamped_pdf = input_pdf.dropna(subset="time")
    freq = (request["frequency"] or "D").replace("H", "h")
    row_counts = timestamped_pdf.groupby(
        [timestamped_pdf.time.dt.to_period(freq), *segments], dropna=False
    ).size()
    return sorted(row_counts), len(input_pdf) - len(timestamped_pdf)


def test_run_requests_writes_expected_profiles_to_table_and_files(
    spark, data_root, tmp_path
):
    data_dir = data_root / "sf0.001"
    output_dir = tmp_path / "files"
    warehouse = FolderWarehouse(spark, data_dir)
    table = ProfileTable(spark, f"{tmp_path}/profiles")
    outcomes = run_requests(
        warehouse, warehouse.table("job_requests"), table, str(output_dir)
    )
    outcomes, db, published_counts = (
        rows_by_key(outcomes, "request_id"),
        open_tables(data_dir),
        defaultdict(list),
    )
    for row in (
        table.read()
        .select(*MODEL_KEY, "period", "segment_values", "n")
        .distinct()
        .collect()
    ):
        published_counts[row.org_id, row.dataset_id].append(row.n)
    file_counts = Counter(path.parts[-6:-4] for path in output_dir.rglob("*.bin"))
    assert Counter(row.status for row in outcomes.values())["done"] > 100
    for request in read_table_rows(data_dir, "job_requests"):
        outcome = outcomes[request["request_id"]]
        row_counts = sorted(published_counts[tuple(map(request.get, MODEL_KEY))])
        if outcome.reason in (None, "null_segments"):
            actual = None if outcome.reason else (row_counts, outcome.rows_without_time)
            assert actual == expected_run(db, request), request
        else:
            assert outcome.status == "refused" or outcome.reason == "missing_sql"
        partition_dirs = tuple(f"{name}={request[name]}" for name in MODEL_KEY)
        assert outcome.profiles == len(row_counts) == file_counts[partition_dirs]
