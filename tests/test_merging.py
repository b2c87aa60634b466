"""Tests that merged and rolled-up profiles match profiles computed from the raw rows."""

from __future__ import annotations

from datetime import timedelta

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyframe import InvalidOption, merge, profile, rollup, summarize
from tallyframe.operators.fanout import profile_frequencies, profile_segmentations
from tallyframe.operators.metadata import (
    merge_metadata,
    add_integration_metadata,
    merge_metadata_entries,
)
from tallyframe.operators.state import SKETCHES
from tallyframe.operators.windows import trailing_profiles
from tests.helpers import (
    assert_same_rows,
    at,
    approx,
    create_df,
    rows_by_key,
    records,
    values_by_key,
)
from tests.pooling import POOLING_EDGE_CASES, expected_pooled_moments

INTEGRATION_METADATA = {"integration": "spark", "integration_version": "_dev_local"}


def assert_same_profiles(actual, expected):
    assert_same_rows(records(summarize(actual)), records(summarize(expected)))


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 2),
            st.sampled_from([at("2022-01-01"), at("2022-01-02 23:59"), None]),
            st.none() | st.integers(-(2**40), 2**40),
            st.none()
            | st.floats(-1e6, 1e6)
            | st.sampled_from([float("nan"), float("inf")]),
            st.none() | st.text(max_size=2),
        ),
        min_size=10,
        max_size=60,
    )
)
def test_merging_any_split_matches_full_profile(spark, rows):
    df = create_df(
        spark, rows, "part int, ts timestamp_ntz, i bigint, x double, s string"
    )
    a, b, c = (profile(df.filter(F.col("part") == part), "ts") for part in range(3))
    assert_same_profiles(merge(c, merge(b, a)), profile(df, "ts"))


def test_merge_with_empty_profiles_is_noop(posts):
    profiles = profile(posts, "ts", segments="kind")
    assert_same_profiles(merge(profiles, profiles.limit(0)), profiles)


def test_rollup_matches_profiling_at_coarser_grain(posts):
    hourly = profile(posts, "ts", "H", segments="kind, dead")
    weekly = rollup(hourly, periods=("H", "W"), segments=("kind, dead", "dead"))
    assert_same_profiles(weekly, profile(posts, "ts", "W", segments="dead"))


def test_fanout_matches_profiling_each_frequency_and_segmentation(posts):
    weekly = profile(posts, "ts", "W")
    monthly = profile(posts, "ts", "M")
    assert_same_profiles(
        profile_frequencies(posts, "ts", ["W", "M", "ME"]), weekly.union(monthly)
    )
    expected = weekly.union(profile(posts, "ts", "W", segments="dead,kind"))
    assert_same_profiles(
        profile_segmentations(posts, "ts", "W", [None, "dead,kind"]), expected
    )


def test_rollup_and_merge_reject_incompatible_keys(posts):
    weekly = profile(posts, "ts", "W", segments="kind")
    with pytest.raises(InvalidOption, match="don't nest"):
        rollup(weekly, periods=("W", "M"))
    with pytest.raises(InvalidOption, match="don't nest"):
        rollup(weekly, segments=("kind", "dead"))
    with pytest.raises(InvalidOption, match="different key columns"):
        merge(weekly, weekly.drop("period"))


def test_day_and_week_with_same_label_are_not_merged(posts):
    merged = merge(*(profile(posts, "ts", freq, columns=["id"]) for freq in "DW"))
    counts = values_by_key(merged, "n", "freq", "period")
    assert (counts["D", at("2022-11-06")], counts["W", at("2022-11-06")]) == (1, 7)


def test_type_widening_preserves_distinct_count_but_string_cast_does_not(posts):
    def profile_scores(dtype):
        return profile(
            posts.withColumn("score", F.col("score").cast(dtype)),
            "ts",
            "Y",
            columns=["score"],
        )

    assert (
        summarize(merge(profile_scores("smallint"), profile_scores("bigint")))
        .first()
        .distinct_est
        == 6
    )
    row = summarize(merge(profile_scores("int"), profile_scores("string"))).first()
    assert (row.distinct_est, row.n_integral, row.n_string) == (12, 6, 6)
    assert (row.mean, row.median) == (4.5, 3)


def test_estimates_are_null_if_any_input_lacks_sketches(posts):
    profiles = profile(posts, "ts", "Y", columns=["score"])
    row = summarize(merge(profiles, profiles.drop(*SKETCHES))).first()
    assert (row.n, row.mean) == (16, 4.5)
    assert (row.median, row.distinct_est, row.top_item) == (None, None, None)


@pytest.mark.parametrize("step", [1, -1])
def test_pooled_moments_match_exact_arithmetic(spark, step):
    rows = [
        (case, at("2022-12-31") - timedelta(days=days_ago), count, mean, m2)
        for case, partials in enumerate(POOLING_EDGE_CASES)
        for days_ago, (count, mean, m2) in enumerate(partials[::step])
    ]
    schema = "series int, period timestamp_ntz, n_finite bigint, mean double, m2 double"
    daily = create_df(spark, rows, schema)
    results = [
        merge(daily.drop("period").repartition(partitions)) for partitions in (1, 2, 3)
    ]
    results.append(
        trailing_profiles(daily, days=200).filter("date(period) = DATE '2022-12-31'")
    )
    expected = {
        case: expected_pooled_moments(partials)
        for case, partials in enumerate(POOLING_EDGE_CASES)
    }
    for merged in results:
        assert {row.series: (row.mean, row.m2) for row in merged.collect()} == expected


def test_mean_is_correct_when_sum_overflows(spark):
    rows = [
        (at(f"2022-01-0{day}"), x, -x)
        for day, x in [(1, 1.5e308), (2, 1e308), (3, 0.0)]
    ]
    df = create_df(spark, rows, "ts timestamp_ntz, x double, y double")
    mean = 1.5e308 / 3 + 1e308 / 3
    for profiles in (
        profile(df, "ts", "Y"),
        rollup(profile(df, "ts"), periods=("D", "Y")),
    ):
        means = values_by_key(profiles, "mean", "column_name")
        assert means == {"ts": None, "x": approx(mean), "y": approx(-mean)}


def test_metadata_is_merged_by_max_value_before_adding_integration_keys(spark):
    rows = [
        (
            "a",
            [
                {"k": "v", "x": "0.10.0"},
                {"k": "v", "x": "0.9.2"},
                {"k": "none", "x": None},
                None,
            ],
        ),
        (
            "a",
            [
                {"k": None, "x": "lost"},
                {"k": "integration", "x": "zzz"},
                {"k": "v", "x": None},
            ],
        ),
        (None, None),
        (None, []),
    ]
    df = create_df(spark, rows, "key string, metadata array<struct<k:string,x:string>>")
    merged = merge_metadata(df, ["key"])
    expected = {
        "a": {"v": "0.9.2", "none": None, **INTEGRATION_METADATA},
        None: INTEGRATION_METADATA,
    }
    assert (
        values_by_key(add_integration_metadata(merged), "metadata", "key") == expected
    )
    assert (
        values_by_key(
            add_integration_metadata(add_integration_metadata(merged)),
            "metadata",
            "key",
        )
        == expected
    )
    assert values_by_key(
        merge_metadata_entries(df, ["key"]), "meta_value", "key", "meta_key"
    ) == {
        (key, name): value
        for key, entries in expected.items()
        for name, value in entries.items()
    }


def test_merge_combines_profile_metadata(posts):
    yearly = profile(posts, "ts", "Y", segments="kind", columns=["id"])
    merged = rows_by_key(
        merge(
            add_integration_metadata(yearly, {"a": "1"}),
            add_integration_metadata(yearly, {"b": "2"}),
        ),
        "segment_values",
    )
    assert merged[(None,)].metadata == {"a": "1", "b": "2", **INTEGRATION_METADATA}
