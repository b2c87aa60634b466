"""Partial profiles: unmerged column summaries that remote jobs upload in batches.

An upload has a ``batch_id`` and an ``attempt``; a later attempt supersedes all rows of the batch's
earlier attempts. Its segment is a single ``segment_value``, and it contains no sketches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.columns import is_finite
from tallyframe.functions.moments import MOMENTS
from tallyframe.functions.periods import time_bucket
from tallyframe.operators.joins import LookupJoiner
from tallyframe.operators.merging import merge
from tallyframe.operators.segments import UNSEGMENTED
from tallyframe.operators.state import POOLED_COUNT, moment_weight_column
from tallyframe.storage import new_checkpoint_path

PROFILE_KEY = (
    "org_id",
    "dataset_id",
    "freq",
    "period",
    "segment_name",
    "segment_value",
)
UPLOAD_COLUMNS = ("state_id", "batch_id", "attempt", "uploaded_at")
IS_LATEST_ATTEMPT = "latest_attempt IS NULL OR attempt = latest_attempt"


def find_retried_batches(uploads: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the batches with multiple attempts, with the highest in ``latest_attempt``."""
    return (
        uploads.groupBy("batch_id")
        .agg(
            F.min("attempt").alias("first"),
            F.max("attempt").alias("latest_attempt"),
            *extra_aggs,
        )
        .filter("first < latest_attempt")
        .drop("first")
    )


def filter_latest_attempts(uploads: DataFrame) -> DataFrame:
    """Keep the rows of each batch's latest attempt. The lookup table holds only retried batches."""
    path = new_checkpoint_path(uploads.sparkSession, "retries")
    joined_df = LookupJoiner(uploads, ["batch_id"]).join_computed(
        find_retried_batches(uploads), path, "left"
    )
    return joined_df.filter(IS_LATEST_ATTEMPT).drop("latest_attempt")


def nullify_invalid_moments(uploads: DataFrame) -> DataFrame:
    """Set a row's moments to null if any is missing or non-finite, so they can't corrupt a merge.

    Such rows still contribute to counts. ``n_pooled`` is the number of values that the remaining
    moments cover.
    """
    weight = F.col(moment_weight_column(uploads))
    is_valid = weight > 0
    for name in MOMENTS:
        is_valid &= is_finite(F.col(name))
    moments = {name: F.when(F.col("_sound"), F.col(name)) for name in MOMENTS}
    return (
        uploads.withColumn("_sound", is_valid)
        .withColumns(
            {**moments, POOLED_COUNT: F.when(F.col("_sound"), weight).otherwise(0)}
        )
        .drop("_sound")
    )


def get_accepted_partials(uploads: DataFrame, *, metadata: bool = False) -> DataFrame:
    """Return each batch's latest attempt as cleaned profile rows for ``merge`` and the rollups."""
    accepted_df = nullify_invalid_moments(filter_latest_attempts(uploads)).drop(
        *UPLOAD_COLUMNS
    )
    return accepted_df if metadata else accepted_df.drop("metadata")


def filter_daily_partials(partials: DataFrame) -> DataFrame:
    """Return the daily partials, with ``period`` truncated to the day."""
    daily_df = partials.filter(F.col("freq") == "D").drop("freq")
    return daily_df.withColumn("period", time_bucket(F.col("period"), "D"))


def roll_up_segments(partials: DataFrame) -> DataFrame:
    """Return each segmentation's overall profile, with its number of segments in ``segment_count``.

    Segmentations cover the same source rows, so they are never merged with each other.
    """
    segment_profiles = merge(partials.filter(F.col("segment_name") != UNSEGMENTED))
    rollup_input = segment_profiles.drop("segment_value").withColumn(
        "segment_count", F.lit(1)
    )
    return merge(rollup_input, summed=["segment_count"])
