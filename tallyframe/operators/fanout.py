"""Profile a table under several calendars or segmentations with a single scan.

Raw rows are profiled once, at a grain fine enough for all targets. Only those profiles, not the
raw rows, are then replicated per target and merged.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.periods import Frequency, common_grain, frequency
from tallyframe.operators.merging import (
    coarsen_periods,
    coarsen_segments,
    merge,
    rollup,
)
from tallyframe.operators.profiling import profile
from tallyframe.operators.segments import (
    Segmentation,
    segment_columns,
    segment_key,
    segment_value,
)

# Merging a profile costs roughly as much as profiling this many rows again.
_ROWS_PER_MERGE = 100


class Grain(NamedTuple):
    """The granularity of a profile: its frequency and segment columns."""

    freq: Frequency
    segments: tuple[str, ...]

    @classmethod
    def of(
        cls, freqs: Sequence[str | Frequency], segments: Segmentation = None
    ) -> Grain:
        """Return the grain that rolls up to all of ``freqs`` under one segmentation."""
        return cls(common_grain(map(frequency, freqs)), segment_columns(segments))

    def refined(self, other: Grain) -> Grain:
        """Return the grain that rolls up to both this grain and ``other``."""
        segments = dict.fromkeys(self.segments + other.segments)
        return Grain.of([self.freq, other.freq], list(segments))


def plan_shared_grains(
    df: DataFrame, time: Column, grains: Sequence[Grain]
) -> dict[Grain, Grain]:
    """Map the ``grains`` that are cheaper to roll up from a shared finer grain to that grain.

    Grains are added coarsest first, as long as each shared profile still summarizes many rows. This
    excludes high-cardinality segmentations, which would make the other rollups expensive.
    """
    finest = reduce(Grain.refined, grains)
    values = segment_key([segment_value(df, name) for name in finest.segments])
    key_counts = df.groupBy(
        finest.freq.key(time).alias("_period"), values.alias("_values")
    ).count()

    def estimate_profile_count(grain: Grain) -> Column:
        period = grain.freq.key(F.col("_period").cast("timestamp_ntz"))
        segments = (
            F.col("_values")[finest.segments.index(name)] for name in grain.segments
        )
        return F.approx_count_distinct(F.struct(period, *segments))

    total_rows, *profile_counts = key_counts.agg(
        F.sum("count"), *map(estimate_profile_count, grains)
    ).first()
    max_profiles = (total_rows or 0) / _ROWS_PER_MERGE
    candidates = {
        grain: size
        for grain, size in zip(grains, profile_counts)
        if size < max_profiles
    }
    if len(candidates) < 2:
        return {}
    sorted_grains = sorted(candidates, key=candidates.get)
    shared_grains = list(accumulate(sorted_grains, Grain.refined))
    count = sum(
        size < max_profiles
        for size in key_counts.agg(*map(estimate_profile_count, shared_grains)).first()
    )
    return (
        dict.fromkeys(sorted_grains[:count], shared_grains[count - 1])
        if count > 1
        else {}
    )


def profile_frequencies(
    df: DataFrame,
    time: str | Column,
    freqs: Sequence[str | Frequency],
    *,
    segments: Segmentation = None,
    columns: Sequence[str] | None = None,
    keep_untimed: bool = False,
) -> DataFrame:
    """Compute profiles for every frequency in ``freqs``, identified by the ``freq`` column."""
    grain = Grain.of(freqs, segments)
    base_profiles = profile(
        df,
        time,
        grain.freq,
        segments=segments,
        columns=columns,
        keep_untimed=keep_untimed,
    )
    return merge_frequencies(base_profiles, grain, freqs, segments=segments)


def merge_frequencies(
    profiles: DataFrame,
    source_grain: Grain,
    freqs: Sequence[str | Frequency],
    *,
    segments: Segmentation = None,
) -> DataFrame:
    """Roll up ``profiles`` from ``source_grain`` to the same result as ``profile_frequencies``."""
    targets = list(dict.fromkeys(map(frequency, freqs)))
    grain = Grain.of(freqs, segments)
    if grain != source_grain:
        profiles = rollup(
            profiles,
            periods=(source_grain.freq, grain.freq),
            segments=(source_grain.segments, segments),
        )
    if targets == [grain.freq]:
        return profiles
    return merge(
        coarsen_periods(profiles, dict.fromkeys(targets, [grain.freq])).drop(
            "source_freq"
        )
    )


def profile_segmentations(
    df: DataFrame,
    time: str | Column,
    freq: str | Frequency,
    segmentations: Sequence[Segmentation],
    *,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Profile every segmentation, identified by ``segment_name``. ``None`` means unsegmented."""
    all_segments = list(
        dict.fromkeys(
            name for segments in segmentations for name in segment_columns(segments)
        )
    )
    base_profiles = profile(df, time, freq, segments=all_segments, columns=columns)
    return merge(coarsen_segments(base_profiles, all_segments, segmentations))


def profile_calendars(
    df: DataFrame,
    time: str | Column,
    calendars: DataFrame,
    *,
    segments: Segmentation = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Profile by custom periods from a calendar table, such as retail months or working days.

    ``calendars`` has ``calendar_name``, ``calendar_date`` and ``period``, with each date once per
    calendar. The calendar's name becomes the profiles' ``freq``. Days missing from a calendar
    are profiled under a null period, so that every calendar covers every row.
    """
    calendar_names = calendars.agg(F.collect_set("calendar_name")).scalar()
    daily_profiles = (
        profile(df, time, "D", segments=segments, columns=columns)
        .withColumn("calendar_date", F.col("period").cast("date"))
        .withColumn("freq", calendar_names)
        .withColumn("freq", F.explode("freq"))
        .drop("period")
    )
    period_lookup = calendars.select(
        F.col("calendar_name").alias("freq"), "calendar_date", "period"
    )
    return merge(
        daily_profiles.join(period_lookup, ["freq", "calendar_date"], "left").drop(
            "calendar_date"
        )
    )
