"""Compact a store of uploaded partial profiles while preserving their statistics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tallyframe.functions.event_time import utc_literal
from tallyframe.functions.periods import time_bucket
from tallyframe.operators.joins import LookupJoiner
from tallyframe.operators.merging import merge
from tallyframe.operators.partials import UPLOAD_COLUMNS, get_accepted_partials
from tallyframe.operators.state import POOLED_COUNT
from tallyframe.sinks.deliveries import DeliveryTable
from tallyframe.storage import new_checkpoint_path

_IS_RECEIPT = "column_name IS NULL"


def compact_uploads(uploads_df: DataFrame, monthly_before: date) -> DataFrame:
    """Compact uploads to one mergeable row per key, in the upload schema with null batch columns.

    Superseded attempts are dropped, and days before ``monthly_before`` are rolled up into months.
    """
    needs_rollup = (F.col("freq") == "D") & (
        F.col("period") < utc_literal(monthly_before)
    )
    rebucketed_df = get_accepted_partials(uploads_df, metadata=True).withColumns(
        {
            "freq": F.when(needs_rollup, "M").otherwise(F.col("freq")),
            "period": F.when(needs_rollup, time_bucket(F.col("period"), "M")).otherwise(
                F.col("period")
            ),
        }
    )
    column_types = {field.name: field.dataType for field in uploads_df.schema}
    return merge(rebucketed_df).withColumns(
        {
            "metadata": F.map_entries("metadata").cast(column_types["metadata"]),
            **{name: F.lit(None).cast(column_types[name]) for name in UPLOAD_COLUMNS},
        }
    )


class PartialStore:
    """A store at ``path`` for uploaded partial profiles matching ``upload_schema``.

    Merging is irreversible, so compaction writes a receipt (a marker row with a null
    ``column_name``) for each merged batch. Late-arriving rows for that batch are never merged in.
    """

    def __init__(self, spark: SparkSession, path: str, upload_schema: StructType):
        schema = StructType(list(upload_schema)).add(POOLED_COUNT, LongType())
        self.table = DeliveryTable(spark, path, schema)

    def add(self, uploads_df: DataFrame, name: str) -> None:
        """Store new uploads. Reusing ``name`` overwrites them until they are compacted."""
        self.table.deliver(uploads_df.withColumn(POOLED_COUNT, F.col("n_finite")), name)

    def read(self) -> DataFrame:
        """Return the input for ``get_accepted_partials``, excluding receipts and late rows."""
        return _join_with_receipts(self.table.read(), "left_anti")

    def too_late(self) -> DataFrame:
        """Return rows that arrived after their batch was compacted (retained but never merged)."""
        return _join_with_receipts(self.table.read(), "left_semi")

    def compact(self, monthly_before: date) -> None:
        """Rewrite the rows from ``read`` using ``compact_uploads``. Safe to interrupt and retry."""

        def compact_table(stored_df: DataFrame) -> DataFrame:
            uploads_df = self.read()
            batch_ids_df = (
                uploads_df.unionByName(stored_df.filter(_IS_RECEIPT))
                .select("batch_id")
                .dropna()
            )
            retained_df = compact_uploads(uploads_df, monthly_before).unionByName(
                self.too_late()
            )
            return retained_df.unionByName(
                batch_ids_df.distinct(), allowMissingColumns=True
            )

        self.table.rewrite(compact_table)


def _join_with_receipts(stored_df: DataFrame, how: str) -> DataFrame:
    receipts_df = stored_df.filter(_IS_RECEIPT)
    path = new_checkpoint_path(stored_df.sparkSession, "receipts")
    joiner = LookupJoiner(stored_df.filter(f"NOT {_IS_RECEIPT}"), ["batch_id"])
    return joiner.join_computed(receipts_df.select("batch_id"), path, how)
