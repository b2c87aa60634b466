"""Tests for period labels, frequency aliases, and period nesting."""

from __future__ import annotations

import itertools
from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyframe import InvalidOption, frequency, time_bucket
from tallyframe.functions.periods import FixedWidth, common_grain
from tests.helpers import at, create_df, records

PANDAS_ALIASES = (
    "D h 15min 6h 30s B W W-WED W-SAT ME MS QE QS QE-JAN QS-FEB YE YS YE-JUN YS-APR"
    " SME SMS BME BMS BQE BQS-JUN BYE-MAR BYS"
).split()
CUSTOM_ALIASES = "7h 3D 250ms 2W 2W-FRI 2ME 6MS 2QE-JAN 2YE".split()


@pytest.fixture(scope="module")
def labels(spark) -> pd.DataFrame:
    """Return period labels spanning a leap day, both DST transitions, and the Unix epoch."""
    timestamps = [
        *pd.date_range("2023-12-20", "2025-01-10", freq="317min").to_pydatetime(),
        *pd.date_range("1969-12-20", "1970-01-10", freq="317min").to_pydatetime(),
        *map(
            at, ["2024-03-10 02:30", "2024-11-03 01:30", "2024-12-31 23:59:59.999999"]
        ),
    ]
    df = create_df(spark, [(ts,) for ts in timestamps], "t timestamp_ntz")
    columns = (
        time_bucket(F.col("t"), alias).alias(alias)
        for alias in PANDAS_ALIASES + CUSTOM_ALIASES
    )
    return pd.DataFrame(records(df.select("t", *columns)))


@pytest.mark.parametrize("alias", PANDAS_ALIASES)
def test_labels_match_pandas(labels, alias):
    for _, group in labels.groupby(labels.t.dt.year > 2000):
        counts = group.groupby(pd.Grouper(key="t", freq=alias)).size()
        assert group[alias].value_counts().to_dict() == counts[counts > 0].to_dict()


@pytest.mark.parametrize("alias", ["7h", "3D", "250ms"])
def test_custom_bucket_widths_align_to_unix_epoch(labels, alias):
    assert (labels[alias] == labels.t.dt.floor(alias)).all()


def test_nesting_is_consistent_with_labels(labels):
    for inner, outer in itertools.permutations(PANDAS_ALIASES + CUSTOM_ALIASES, 2):
        if frequency(inner).nests_in(frequency(outer)):
            assert labels.groupby(inner)[outer].nunique().max() == 1, (inner, outer)


@pytest.mark.parametrize(
    ("inner", "outer", "nests"),
    [
        ("H", "W", True),
        ("D", "M", True),
        ("M", "Y-JUN", True),
        ("B", "W", True),
        ("W", "2W", True),
    ]
    + [
        ("W", "M", False),
        ("7H", "D", False),
        ("Q-JAN", "Y", False),
        ("B", "W-SAT", False),
    ],
)
def test_nesting(inner, outer, nests):
    assert frequency(inner).nests_in(frequency(outer)) == nests


@pytest.mark.parametrize(
    ("spellings", "canonical"),
    [("h 60min", "H"), ("15T", "15min"), ("24H d", "D"), ("W-SUN", "W"), ("ME", "M")]
    + [
        ("QE Q-DEC 3M", "Q"),
        ("A YE 12M", "Y"),
        ("AS YS-JAN", "YS"),
        ("Q-APR QE-JAN", "Q-JAN"),
    ],
)
def test_equivalent_frequencies_normalize_to_canonical_alias(spellings, canonical):
    assert {frequency(alias).alias for alias in spellings.split()} == {canonical}


@pytest.mark.parametrize("alias", PANDAS_ALIASES + CUSTOM_ALIASES)
def test_canonical_alias_round_trips(alias):
    assert frequency(frequency(alias).alias) == frequency(alias)


@pytest.mark.parametrize(
    "alias", ["", "X", "0D", "-1D", "D-MON", "W-JAN", "M-JAN", "Q-WED", " D"]
)
def test_rejects_unknown_frequencies(alias):
    with pytest.raises(InvalidOption, match="unknown frequency"):
        frequency(alias)


def test_origin_shifts_fixed_width_buckets(spark):
    shifted_freq = FixedWidth(timedelta(days=1), origin=datetime(2024, 1, 1, 6))
    df = create_df(
        spark, [(at("2023-05-05 05:59"),), (at("2024-05-05 06:00"),)], "t timestamp_ntz"
    )
    actual = [row[0] for row in df.select(shifted_freq.label(F.col("t"))).collect()]
    assert actual == [at("2023-05-04 06:00"), at("2024-05-05 06:00")]
    assert shifted_freq.alias != "D" and not shifted_freq.nests_in(frequency("W"))


@pytest.mark.parametrize(
    ("aliases", "grain"), [("W M", "D"), ("Y M Q", "M"), ("6H 7H", "H"), ("3D W", "D")]
)
def test_common_grain(aliases, grain):
    assert common_grain(map(frequency, aliases.split())).alias == grain
