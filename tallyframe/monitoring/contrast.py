"""Compare segments to find the source of a mean shift or an increase in null rate."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.moments import MOMENTS, sample_stddev
from tallyframe.operators.joins import join_on_keys
from tallyframe.operators.merging import merge_by, merge_statistics
from tallyframe.operators.state import key_columns
from tallyframe.storage import materialize, new_checkpoint_path


def segment_contrasts(profiles_df: DataFrame) -> DataFrame:
    """Compare each segment's ``null_rate`` and ``mean`` with all other segments in its period.

    ``effect_size`` is the difference in means divided by the period's overall standard deviation.
    The ``rest_*`` statistics subtract the segment from the period totals, which avoids a pairwise
    join of segments.
    """
    group_keys = key_columns(profiles_df, without=("segment_values",))
    # Bucket the totals by magnitude to avoid catastrophic cancellation: subtracting a huge segment
    # from a single grand total would lose the precision of the remaining small segments.
    segments_df = (
        profiles_df.select(
            *group_keys, "segment_values", "n", "null_count", "n_finite", *MOMENTS
        )
        .withColumn("total", F.col("n_finite") * F.col("mean"))
        .withColumn("magnitude", F.floor(F.log(1000.0, F.abs("total"))))
    )
    segments_df = materialize(
        segments_df, new_checkpoint_path(profiles_df.sparkSession, "segments")
    )
    buckets_df = merge_by(segments_df, [*group_keys, "magnitude"], total=F.sum)
    bucket_totals = F.collect_list(F.struct("magnitude", "total")).alias("tiers")
    overall_df = merge_statistics(
        buckets_df, partial(buckets_df.groupBy(*group_keys).agg, bucket_totals)
    ).select(
        *group_keys,
        F.struct("n", "null_count", "n_finite", "m2", "tiers").alias("whole"),
    )
    overall = F.col("whole")

    def add_bucket(acc: Column, bucket: Column) -> Column:
        segment_total = F.when(
            bucket["magnitude"] == F.col("magnitude"), F.col("total")
        ).otherwise(0.0)
        return acc + F.coalesce(bucket["total"] - segment_total, F.lit(0.0))

    def get_rest_count(count_column: str) -> Column:
        return overall[count_column] - F.col(count_column)

    rest_mean = F.try_divide(
        F.aggregate(overall["tiers"], F.lit(0.0), add_bucket),
        get_rest_count("n_finite"),
    )
    overall_stddev = F.expr(sample_stddev("whole.m2", "whole.n_finite"))
    return (
        join_on_keys(segments_df, overall_df, group_keys)
        .withColumn("rest_mean", rest_mean)
        .select(
            *group_keys,
            "segment_values",
            "n",
            (F.col("null_count") / F.col("n")).alias("null_rate"),
            F.try_divide(get_rest_count("null_count"), get_rest_count("n")).alias(
                "rest_null_rate"
            ),
            "mean",
            "rest_mean",
            F.try_divide(F.col("mean") - F.col("rest_mean"), overall_stddev).alias(
                "effect_size"
            ),
        )
    )
