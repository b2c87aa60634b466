"""Edge-case tests for the quantile, ancestry, monitoring and machine learning operators."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tallyframe import profile
from tallyframe.monitoring.anomalies import detect_anomalous_periods
from tallyframe.monitoring.baselines import clipped_moments
from tallyframe.monitoring.change_points import split_at_change_points
from tallyframe.monitoring.classifier import detect_drift, drift_report, fit_drift_model
from tallyframe.monitoring.clustering import cluster_segments
from tallyframe.monitoring.contrast import segment_contrasts
from tallyframe.monitoring.drift import category_drift, distribution_drift
from tallyframe.monitoring.forecast import forecast_volumes
from tallyframe.monitoring.null_rates import null_rate_changes
from tallyframe.monitoring.roles import classify_columns
from tallyframe.monitoring.schema_changes import detect_schema_changes
from tallyframe.operators import joins
from tallyframe.operators.ancestry import with_ancestry
from tallyframe.operators.histograms import compute_histograms
from tallyframe.operators.selection import exact_quantiles
from tests.helpers import at, approx, create_df, rows_by_key, values_by_key

NAN, INF = float("nan"), float("inf")


def day(offset):
    return at("2022-08-01") + timedelta(days=offset)


@pytest.mark.parametrize("direct_values", [2, 100_000])
def test_exact_quantiles_match_sorted_reference(spark, direct_values):
    rng = random.Random(1)
    groups = {
        "tight": [1e7 + rng.random() / 1000 for _ in range(700)],
        "wide": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(500)
        ],
        "ties": [rng.choice([-0.0, 0.0, 0.0, 5e-324, 2.0]) for _ in range(300)],
        None: [4.0],
        "none": [],
    }
    rows = [
        (key, x) for key, values in groups.items() for x in [*values, None, NAN, INF]
    ]
    df = create_df(spark, rows, "g string, x double")
    percents = [0, 1, 50, 99, 100]
    result = exact_quantiles(
        df, {"g": F.col("g")}, ["x"], percents, direct_values=direct_values
    )
    for (key, percent), value in values_by_key(
        result, "quantile_value", "g", "rank_percent"
    ).items():
        rank = max(math.ceil(percent * len(groups[key]) / 100), 1)
        assert value == (sorted(groups[key]) or [None])[rank - 1]
    assert result.count() == len(groups) * len(percents)


@pytest.mark.parametrize("broadcast_bytes", [0, joins.MAX_BROADCAST_BYTES])
def test_ancestry_resolves_chains_but_not_cycles_or_orphans(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    chain = [(node, node - 1 if node else None, "story") for node in range(70)]
    unrooted = [
        (100, 101, "x"),
        (101, 102, "x"),
        (102, 100, "x"),
        (103, 102, "x"),
        (104, 104, "x"),
    ]
    unrooted += [(110, 999, "x"), (111, 110, "x")]
    duplicates = [(0, None, "job"), (5, 60, "x"), (6, None, "x")]
    df = create_df(
        spark, chain + unrooted + duplicates, "id int, parent int, kind string"
    )
    result = with_ancestry(df, "id", "parent", "kind").collect()
    assert len(result) == df.count()
    assert all(
        (x.depth, x.root_label) == ((x.id, "job") if x.id < 70 else (None, None))
        for x in result
    )


def test_clipping_respects_max_passes_and_skips_small_groups(spark):
    groups = {
        "steep": [0.0] * 20 + [1.0, 100.0, 1e4, 1e6],
        "one": [5.0],
        "none": [NAN],
        "flat": [0.1] * 30,
    }
    df = create_df(
        spark,
        [(key, x) for key, values in groups.items() for x in values],
        "g string, x double",
    )
    result = rows_by_key(clipped_moments(df, ["g"], ["x"], max_passes=2), "g")
    assert {
        key: (x.n_finite, x.rounds, x.n_kept, x.max_value) for key, x in result.items()
    } == {
        "steep": (24, 2, 22, 100.0),
        "one": (1, 0, 1, 5.0),
        "none": (0, 0, 0, None),
        "flat": (30, 0, 30, 0.1),
    }


def test_series_are_split_only_at_change_points(spark):
    series = {
        "steps": [1e9] * 8 + [1e9 + 1] * 7 + [1e9 + 5] * 9,
        "flat": [0.1] * 30,
        "short": [0.0] * 7 + [9.0] * 6,
    }
    rows = [
        (key, day(2 * n), 1 + n, x)
        for key, values in series.items()
        for n, x in enumerate(values)
    ] * 2
    daily_df = create_df(
        spark, rows, "s string, period timestamp_ntz, n_finite bigint, mean double"
    )
    result = split_at_change_points(daily_df).orderBy("s", "first_day").collect()
    assert [(x.s, x.day_count) for x in result] == [
        ("flat", 30),
        ("short", 13),
        ("steps", 8),
        ("steps", 7),
        ("steps", 9),
    ]


def test_small_histograms_are_exact_and_constant_column_fills_one_bin(spark):
    df = create_df(
        spark,
        [(day(0), x, 3.0) for x in (0.0, 1.0, 1.5, 10.0)],
        "ts timestamp_ntz, x double, c double",
    )
    counts = values_by_key(
        compute_histograms(profile(df, "ts")).filter("count_est > 0"),
        "count_est",
        "column_name",
        "bin_number",
    )
    assert counts == {("x", 1): 2, ("x", 2): 1, ("x", 10): 1, ("c", 1): 4}


def test_drift_is_zero_for_identical_and_one_for_disjoint_distributions(spark):
    weeks = {0: [1, 1, 2], 7: [1, 1, 2] * 7, 14: [5, 6], 21: [None]}
    df = create_df(
        spark,
        [(day(n), x) for n, values in weeks.items() for x in values],
        "ts timestamp_ntz, x int",
    )
    expected = {day(13): 0.0, day(20): 1.0, day(27): None}
    cutoff = date(2022, 8, 8)
    by_category = category_drift(df, "ts", "W", ["x"], cutoff)
    by_distribution = distribution_drift(profile(df, "ts", "W", columns=["x"]), cutoff)
    assert values_by_key(by_category, "hellinger", "period") == expected
    assert values_by_key(by_distribution, "ks_est", "period") == expected


def test_extreme_segment_does_not_distort_complement_statistics(spark):
    rows = [
        (day(0), "huge", 1e30),
        (day(0), "a", 1.0),
        (day(0), None, 2.0),
        (day(0), None, None),
    ]
    profiles = profile(
        create_df(spark, rows, "ts timestamp_ntz, s string, x double"),
        "ts",
        segments="s",
        columns=["x"],
    )
    row = rows_by_key(segment_contrasts(profiles), "segment_values")[("huge",)]
    assert (row.rest_mean, row.rest_null_rate) == approx((1.5, 1 / 3))


def test_null_rate_change_exactly_at_threshold_does_not_alert(spark):
    rows = [
        ("x", day(n), 10, nulls) for n, nulls in [(0, 3), (14, 4), (15, 6), (30, 0)]
    ]
    daily_df = create_df(
        spark,
        rows,
        "column_name string, period timestamp_ntz, n bigint, null_count bigint",
    )
    result = null_rate_changes(daily_df).orderBy("period").collect()
    assert [(x.baseline_rate, x.alert) for x in result] == [
        (None, False),
        (0.3, False),
        (0.4, True),
        (None, False),
    ]


def test_detects_removed_added_and_retyped_column(spark):
    rows = [("d", day(n), "keep", 1, 0) for n in (0, 1, 5, 6, 7, 8)]
    rows += [
        ("d", day(n), "x", *type_counts)
        for n, type_counts in {
            0: (1, 0),
            5: (1, 0),
            6: (1, 1),
            7: (0, 0),
            8: (0, 1),
        }.items()
    ]
    ddl = "dataset string, period timestamp_ntz, column_name string, n_integral int, n_string int"
    result = (
        detect_schema_changes(create_df(spark, rows, ddl), ["dataset"])
        .orderBy("period")
        .collect()
    )
    assert [(x.period, x.change_kind, x.old_types, x.new_types) for x in result] == [
        (day(1), "removed", "integral", None),
        (day(5), "added", None, "integral"),
        (day(6), "retyped", "integral", "integral,string"),
    ]


def test_forecasts_are_never_negative_and_skip_unseen_weekdays(spark):
    rows = [("falling", day(0), 80), ("falling", day(7), 10), ("new", day(0), 5)]
    result = forecast_volumes(
        create_df(spark, rows, "m string, period timestamp_ntz, n int"), ["m"]
    )
    assert result.count() == 14
    assert {
        (x.m, x.period, x.slope, x.expected_rows) for x in result.dropna().collect()
    } == {
        ("falling", day(14), -10.0, 0.0),
        ("new", day(7), 0.0, 5.0),
    }


def test_anomaly_distance_is_null_when_a_mean_is_constant(spark):
    rows = [("m", day(n), float(n % 3), 0.1) for n in range(20) for _ in range(n + 1)]
    daily_df = profile(
        create_df(spark, rows, "m string, ts timestamp_ntz, a double, b double"),
        "ts",
        by=["m"],
    )
    result = detect_anomalous_periods(
        daily_df, ["m"], ["a", "b"], date(2022, 8, 15)
    ).collect()
    assert [(x.distance, x.is_unusual) for x in result] == [(None, False)] * 20


def test_constant_column_detection_is_exact(spark):
    columns = {
        "zeros": (0.0, -0.0),
        "nans": (NAN, NAN),
        "infs": (INF, -INF),
        "gone": (None, None),
    }
    df = create_df(
        spark,
        list(zip(*columns.values())),
        ", ".join(f"{name} double" for name in columns),
    )
    roles = values_by_key(classify_columns(df), "column_role", "column_name")
    assert roles == {
        "zeros": "constant",
        "nans": "constant",
        "infs": "category",
        "gone": "empty",
    }
    assert {x.column_role for x in classify_columns(df.limit(0)).collect()} == {"empty"}


@pytest.fixture
def snapshots(spark):
    """Return snapshots whose recent rows differ in variance and missing values, but not in mean."""
    return spark.range(4000, numPartitions=2).selectExpr(
        "id % 2 = 0 AS recent",
        "id % 5 = 0 AS held",
        "randn(1) * IF(id % 2 = 0, 5, 1) AS spread",
        "IF(id % 2 = 0 AND rand(2) < 0.5, double('nan'), randn(3)) AS gaps",
        "randn(4) AS noise",
        "double(NULL) AS empty",
    )


def test_classifier_detects_drift_in_variance_and_missing_values(snapshots):
    features = ["spread", "gaps", "noise", "empty"]
    model = fit_drift_model(snapshots, features, F.col("recent"))
    assert set(model.drifted[:2]) == {"spread", "gaps"}
    scored = detect_drift(snapshots, features, F.col("recent"), F.col("held"))
    assert drift_report(scored)["drift_score"] > 0.9


def test_holdout_rows_are_excluded_from_training(snapshots):
    leaky_df = snapshots.withColumn(
        "leak", F.when(F.col("held"), F.col("recent").cast("double"))
    )
    scored = detect_drift(leaky_df, ["noise", "leak"], F.col("recent"), F.col("held"))
    assert drift_report(scored)["drift_score"] == pytest.approx(0.5, abs=0.08)


@pytest.mark.parametrize(
    ("training", "expected"), [("recent", 1.0), ("NOT recent", 0.0), ("false", 0.5)]
)
def test_classifier_predicts_constant_with_fewer_than_two_classes(
    snapshots, training, expected
):
    scored = detect_drift(snapshots, ["noise"], F.col("recent"), ~F.expr(training))
    assert {row.probability for row in scored.collect()} == {expected}


def test_clustering_handles_fewer_distinct_segments_than_clusters(spark):
    segments = create_df(
        spark, [("a", 0.0), ("b", 0.0), ("c", 1.0)], "name string, share double"
    )
    result = rows_by_key(cluster_segments(segments, ["share"]), "name")
    assert result["a"].cluster_id == result["b"].cluster_id != result["c"].cluster_id
    assert {row.squared_distance for row in result.values()} == {0.0}
    assert cluster_segments(segments.limit(0), ["share"]).collect() == []
