"""Keep daily profiles up to date when a table receives late-arriving or corrected rows.

A value can't be removed from a profile once aggregated, so the days affected by a correction are
reprofiled and overwritten. All other days are left unchanged.

Current versions are tracked in a changelog partitioned by day. Each run appends the new current
versions and a retraction for each version they supersede. It looks up only the incoming ids and
profiles only the affected days, so unchanged ids are neither shuffled nor rewritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.columns import column, constant, require_columns
from tallyframe.functions.event_time import event_time
from tallyframe.operators.joins import LookupJoiner
from tallyframe.operators.metadata import add_integration_metadata
from tallyframe.operators.profiling import profile
from tallyframe.operators.segments import UNSEGMENTED
from tallyframe.sinks.deliveries import DELIVERY, DeliveryTable
from tallyframe.sinks.profile_table import ProfileTable, addressed
from tallyframe.storage import materialize, temporary_folder

RUN_METADATA_KEY = "run"

_NO_DAY = "none"


@dataclass(frozen=True)
class CorrectedProfiles:
    """Daily profiles of the current version of each id, published to one dataset of ``table``.

    An id's current version is its latest row by the ``version_order`` columns, with nulls sorting
    lowest. Versions are stored at ``versions_path``. Each profile's ``run`` metadata key records
    the run that wrote it.
    """

    table: ProfileTable
    versions_path: str
    org_id: str
    dataset_id: str
    id_column: str
    version_order: Sequence[str]
    date_column: str
    columns: Sequence[str]

    def take_in(self, updates_df: DataFrame, run_name: str) -> None:
        """Upsert ``updates_df`` and overwrite the affected days, deleting any left empty.

        A day is affected if it contains the current version of an incoming id before or after the
        upsert. A run interrupted at any point can be retried under the same name.
        """
        with temporary_folder(updates_df.sparkSession, "corrections") as temp_dir:
            incoming_df = materialize(
                self._greatest_versions(updates_df), f"{temp_dir}/offered"
            )
            changelog = DeliveryTable(
                self.table.spark,
                self.versions_path,
                incoming_df.schema,
                partition_by=["day"],
            )
            ranked_df = _rank_versions(
                incoming_df, changelog.delivered().drop(DELIVERY), temp_dir
            )
            is_changed = F.expr(
                "is_current != (added_by IS NOT NULL AND retracted_in IS NULL)"
            )
            affected_df = ranked_df.filter(
                F.col("is_current") | is_changed | (F.col("retracted_in") == run_name)
            )
            # Safe to collect: the number of distinct days is bounded by the date range.
            days = [row.day for row in affected_df.select("day").distinct().collect()]
            attempt_id = uuid.uuid4().hex
            entries_df = ranked_df.filter(is_changed).withColumns(
                {
                    "added_by": F.coalesce("added_by", F.lit(attempt_id)),
                    "retracted_in": F.when(~F.col("is_current"), run_name),
                }
            )
            changelog.deliver(entries_df.hint("rebalance", "day"), attempt_id)
            self._publish(changelog, sorted(set(days) - {_NO_DAY}), run_name, temp_dir)

    def _greatest_versions(self, df: DataFrame) -> DataFrame:
        """Return the latest version of each id in ``df`` as an uncommitted changelog entry."""
        version_cols = dict.fromkeys(
            [*self.version_order, self.date_column, *self.columns]
        )
        require_columns(df, [self.id_column, *version_cols])
        day = event_time(df, self.date_column).cast("date").cast("string")
        entry = F.struct(
            F.struct(*map(column, version_cols)).alias("version"),
            F.coalesce(day, F.lit(_NO_DAY)).alias("day"),
        )
        latest_df = df.groupBy(column(self.id_column).alias("id")).agg(
            F.max(entry).alias("entry")
        )
        null_cols = (
            F.lit(None).cast("string").alias(name)
            for name in ("added_by", "retracted_in")
        )
        return latest_df.select("id", "entry.*", *null_cols)

    def _publish(
        self,
        changelog: DeliveryTable,
        days: Sequence[str],
        run_name: str,
        temp_dir: str,
    ) -> None:
        entries_df = changelog.delivered(within=[{"day": day} for day in days])
        join_keys = ["id", "added_by"]
        retracted_df = entries_df.filter("retracted_in IS NOT NULL").select(*join_keys)
        current_df = LookupJoiner(entries_df, join_keys).join_computed(
            retracted_df, f"{temp_dir}/retracted", "left_anti"
        )
        profiles_df = profile(
            current_df.select("version.*"), self.date_column, "D", columns=self.columns
        )
        periods_df = changelog.spark.tvf.explode(
            constant(days, "array<string>")
        ).select(
            F.col("col").cast("timestamp_ntz").alias("period"),
            F.lit("D").alias("freq"),
            F.lit(UNSEGMENTED).alias("segment_name"),
        )
        dataset_key = (self.org_id, self.dataset_id)
        output_df = add_integration_metadata(
            addressed(profiles_df, *dataset_key), {RUN_METADATA_KEY: run_name}
        )
        self.table.publish(
            output_df, run_name, covers=addressed(periods_df, *dataset_key)
        )


def _rank_versions(
    incoming_df: DataFrame, changelog_df: DataFrame, temp_dir: str
) -> DataFrame:
    """Return one row per new or logged version of the incoming ids, with an ``is_current`` flag."""
    if not changelog_df.inputFiles():
        return incoming_df.withColumn("is_current", F.lit(True))
    existing_df = LookupJoiner(changelog_df, ["id"]).join_computed(
        incoming_df.select("id"), f"{temp_dir}/ids", "left_semi"
    )
    # An id has at most two entries for each run that changed it.
    grouped_versions = (
        existing_df.unionByName(incoming_df)
        .repartition("id")
        .groupBy("id", "version", "day")
    )
    versions_df = grouped_versions.agg(
        *(F.max(name).alias(name) for name in ("added_by", "retracted_in"))
    )
    is_current = F.col("version") == F.max("version").over(Window.partitionBy("id"))
    return materialize(
        versions_df.withColumn("is_current", is_current), f"{temp_dir}/ranked"
    )
