"""Merge streamed partial profiles into all-time profiles, retracting superseded attempts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyframe.operators.joins import LookupJoiner
from tallyframe.operators.merging import merge_by
from tallyframe.operators.partials import (
    IS_LATEST_ATTEMPT,
    find_retried_batches,
    nullify_invalid_moments,
)
from tallyframe.operators.state import MEAN_RESIDUAL
from tallyframe.sinks.deliveries import DELIVERY, DeliveryTable
from tallyframe.storage import ObservedCounts, materialize, temporary_folder
from tallyframe.streaming.job import StreamJob, write_batch

ALL_TIME_KEY = ("org_id", "dataset_id", "freq", "segment_name", "column_name")

# A batch belongs to one dataset, so a retry affects only one ledger bucket.
_BUCKET_COLUMNS = ("org_id", "dataset_id", "freq")
_NUM_BUCKETS = 256


class PartialMergeStream(StreamJob):
    """Merges uploads across all periods and segments, using only each batch's highest attempt.

    Each micro-batch is merged into the stored profiles for its keys. Aggregates such as min aren't
    invertible, so each attempt's contribution is also stored in a ledger bucketed by key. The
    ledger is read only on a retry, and only for the retried batch's buckets, to recompute the
    affected keys. Keys with no remaining contributions are deleted. Attempts may arrive out of
    order and span multiple micro-batches.
    """

    def __init__(self, stream: DataFrame, folder: str):
        super().__init__(stream.drop("metadata"), folder)
        contributions_df = _aggregate_uploads(
            self.spark.createDataFrame([], self.stream.schema)
        )
        attempts_df = _distinct_attempts(contributions_df)
        merged_df = _merge_profiles(contributions_df, ALL_TIME_KEY)
        self.attempts = DeliveryTable(
            self.spark, f"{self.folder}/attempts", attempts_df.schema
        )
        self.ledger = DeliveryTable(
            self.spark,
            f"{self.folder}/ledger",
            contributions_df.schema,
            partition_by=["bucket"],
        )
        self.table = DeliveryTable(
            self.spark, f"{self.folder}/profiles", merged_df.schema, key=ALL_TIME_KEY
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"profiles": self.stream.writeStream.foreachBatch(self._update)}

    def _update(self, uploads_df: DataFrame, micro_batch_id: int) -> None:
        with temporary_folder(self.spark, "contributions") as temp_dir:
            id_range = ObservedCounts(
                lowest=F.min("batch_id"), highest=F.max("batch_id")
            )
            contributions_df = materialize(
                id_range.watch(_aggregate_uploads(uploads_df)), f"{temp_dir}/new"
            )
            delivery_name = write_batch(
                self.ledger,
                contributions_df.hint("rebalance", "bucket"),
                micro_batch_id,
            )
            write_batch(
                self.attempts, _distinct_attempts(contributions_df), micro_batch_id
            )
            attempts_df = self.attempts.delivered().withColumn(
                "is_new", F.col(DELIVERY) == delivery_name
            )
            candidates_df = attempts_df.filter(
                F.col("batch_id").between(id_range["lowest"], id_range["highest"])
            )
            buckets_df = (
                _find_retried_batches(candidates_df)
                .filter("is_retried_now")
                .select(F.explode("buckets"))
            )
            retried_buckets = [bucket for (bucket,) in buckets_df.distinct().collect()]

            existing_df = self.table.read(without=delivery_name).withColumn(
                "has_changed", F.lit(False)
            )
            incoming_df = contributions_df.select(
                *self.table.schema.names, F.lit(True).alias("has_changed")
            )
            partials_df = existing_df.unionByName(incoming_df).filter(
                ~_bucket_id().isin(retried_buckets)
            )
            if retried_buckets:
                history_df = self._standing(
                    retried_buckets,
                    _find_retried_batches(attempts_df),
                    delivery_name,
                    f"{temp_dir}/retries",
                )
                partials_df = partials_df.unionByName(history_df)
            keys_df = partials_df.filter("has_changed").select(*ALL_TIME_KEY).distinct()
            changed_df = LookupJoiner(partials_df, ALL_TIME_KEY).join_computed(
                keys_df, f"{temp_dir}/keys", "left_semi"
            )
            write_batch(
                self.table,
                _merge_profiles(changed_df, ALL_TIME_KEY),
                micro_batch_id,
                F.col("n").isNull(),
            )

    def _standing(
        self,
        buckets: Sequence[str],
        retries_df: DataFrame,
        delivery_name: str,
        path: str,
    ) -> DataFrame:
        """Read all contributions in ``buckets``, nulling the statistics of superseded attempts."""
        ledger_df = self.ledger.delivered(
            within=[{"bucket": bucket} for bucket in buckets]
        )
        joined_df = LookupJoiner(ledger_df, ["batch_id"]).join_computed(
            retries_df.drop("buckets"), path, "left"
        )
        stat_columns = [
            name for name in self.table.schema.names if name not in ALL_TIME_KEY
        ]
        return joined_df.select(
            *ALL_TIME_KEY,
            *(
                F.when(F.expr(IS_LATEST_ATTEMPT), F.col(name)).alias(name)
                for name in stat_columns
            ),
            F.coalesce("is_retried_now", F.col(DELIVERY) == delivery_name).alias(
                "has_changed"
            ),
        )


def _bucket_id() -> Column:
    return F.pmod(F.xxhash64(*_BUCKET_COLUMNS), _NUM_BUCKETS).cast("string")


def _aggregate_uploads(uploads_df: DataFrame) -> DataFrame:
    partials_df = nullify_invalid_moments(uploads_df).withColumns(
        {
            "first_period": F.col("period"),
            "last_period": F.col("period"),
            MEAN_RESIDUAL: F.lit(0.0),
        }
    )
    return _merge_profiles(
        partials_df, ("batch_id", "attempt", *ALL_TIME_KEY)
    ).withColumn("bucket", _bucket_id())


def _distinct_attempts(contributions_df: DataFrame) -> DataFrame:
    return contributions_df.select("batch_id", "attempt", "bucket").distinct()


def _find_retried_batches(attempts_df: DataFrame) -> DataFrame:
    is_retried_now = F.bool_or("is_new").alias("is_retried_now")
    return find_retried_batches(
        attempts_df, is_retried_now, F.collect_set("bucket").alias("buckets")
    )


def _merge_profiles(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return merge_by(df, keys, first_period=F.min, last_period=F.max)
