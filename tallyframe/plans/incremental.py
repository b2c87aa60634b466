"""Update profiles incrementally with each new batch, without rereading earlier batches."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyframe.operators.merging import merge
from tallyframe.operators.profiling import profile
from tallyframe.operators.segments import Segmentation
from tallyframe.sinks.deliveries import DeliveryTable
from tallyframe.sinks.profile_table import published_schema


@dataclass
class IncrementalProfiles:
    """Per-batch partial profiles, stored at ``path`` and merged on read.

    A late-arriving row adds a partial profile to its own period. Each batch is stored under its
    id, so a retry overwrites the earlier result instead of double counting.
    """

    spark: SparkSession
    path: str
    date_column: str
    freq: str = "D"
    segments: Segmentation = None
    columns: Sequence[str] | None = None

    def add(self, batch_id: str, df: DataFrame) -> None:
        """Profile one batch and store its partial profiles."""
        partials_df = profile(
            df,
            self.date_column,
            self.freq,
            segments=self.segments,
            columns=self.columns,
        )
        self._parts.deliver(partials_df, f"batch-{batch_id}")

    def read(self) -> DataFrame:
        """Return the merged profiles of all batches, as if they had been profiled together."""
        return merge(self._parts.read())

    def settle(self) -> None:
        """Compact stored partials for faster reads. Later retries of these batches are skipped."""
        self._parts.rewrite(merge)

    @cached_property
    def _parts(self) -> DeliveryTable:
        excluded = ("org_id", "dataset_id", "metadata")
        schema = StructType(
            [field for field in published_schema() if field.name not in excluded]
        )
        return DeliveryTable(self.spark, self.path, schema)
