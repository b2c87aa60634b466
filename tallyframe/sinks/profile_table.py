"""The table of published profiles for all organizations and datasets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyframe.operators.metadata import add_integration_metadata
from tallyframe.operators.state import SKETCHES, STATE_TYPES
from tallyframe.sinks.deliveries import DELIVERY, DeliveryTable, Partition

# A feed is a job's publish target: one dataset at a given frequency and segmentation.
FEED_KEY = ("org_id", "dataset_id", "freq", "segment_name")
PERIOD_KEY = (*FEED_KEY, "period")
PROFILE_KEY = (*PERIOD_KEY, "segment_values")

_COLUMN_TYPES = {
    **dict.fromkeys(FEED_KEY, "string"),
    "period": "timestamp_ntz",
    "segment_values": "array<string>",
    "column_name": "string",
    **STATE_TYPES,
}


def published_schema() -> StructType:
    """Return the schema of a published profile, used by both the table and the files."""
    return StructType.fromDDL(
        ", ".join(f"{name} {ddl}" for name, ddl in _COLUMN_TYPES.items())
    )


def addressed(profiles: DataFrame, org_id: str, dataset_id: str) -> DataFrame:
    """Add the target ``org_id`` and ``dataset_id`` columns to ``profiles``."""
    return profiles.withColumns(
        {"org_id": F.lit(org_id), "dataset_id": F.lit(dataset_id)}
    )


def to_published_schema(profiles: DataFrame) -> DataFrame:
    """Add integration metadata to ``profiles`` and fill missing sketch columns with nulls."""
    missing_sketches = [name for name in SKETCHES if name not in profiles.columns]
    return add_integration_metadata(profiles).withColumns(
        {name: F.lit(None).cast(STATE_TYPES[name]) for name in missing_sketches}
    )


class ProfileTable(DeliveryTable):
    """Profiles keyed by organization, dataset, frequency, segmentation and period.

    Publishing a period replaces all its stored rows, across every segment and column. Other
    periods written by other deliveries are unchanged.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, published_schema(), key=PERIOD_KEY, partition_by=FEED_KEY
        )

    def publish(
        self,
        profiles: DataFrame,
        delivery: str | Column,
        *,
        covers: DataFrame | None = None,
    ) -> None:
        """Upsert ``profiles`` with integration metadata. A failed write raises and changes nothing.

        ``profiles`` must include ``org_id`` and ``dataset_id``. ``covers`` lists feeds and periods
        whose profiles are deleted unless replacements are given.
        """
        df = to_published_schema(profiles)
        if covers is not None:
            df = df.unionByName(covers.select(*self.key), allowMissingColumns=True)
        self.deliver(df, delivery, withdrawn=F.col("column_name").isNull())

    def publish_runs(self, profiles: DataFrame, runs: Sequence[Partition]) -> DataFrame:
        """Publish the full output of ``runs``. Each run and row has a feed and a ``delivery``.

        Periods that a run previously published but no longer has profiles for are deleted. Returns
        the runs' current rows, with a tombstone (null ``column_name``) for each previous period.
        Tombstones are stored too, so a retry of an interrupted run can still find those periods.
        """
        previous_keys = self.standing(runs).select(*self.key, DELIVERY).distinct()
        df = to_published_schema(profiles)
        if previous_keys.inputFiles():
            # Rebalance so the tombstones don't add an extra file to each delivery's directory.
            df = df.unionByName(previous_keys, allowMissingColumns=True).hint(
                "rebalance", *self.key
            )
        self.deliver(df, F.col(DELIVERY), withdrawn=F.col("column_name").isNull())
        return self.standing(runs)
