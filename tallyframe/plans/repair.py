"""Reconcile a job's profile table with its profile files, restoring each from the other.

The table is the source of truth for every period it contains. A missing period is republished from
its files if they are all readable. Otherwise, its profiles are recomputed from the source rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyframe.errors import InvalidOption
from tallyframe.functions.columns import any_of
from tallyframe.functions.event_time import is_in_time_range, utc_literal
from tallyframe.functions.periods import FixedWidth, frequency
from tallyframe.operators.serialization import deserialize, is_readable, serialize
from tallyframe.plans.job import ProfileJob, read_validated_rows, build_job_profiles
from tallyframe.sinks.deliveries import DELIVERY, DeliveryTable
from tallyframe.sinks.profile_files import list_profile_files, write_profile_files
from tallyframe.sinks.profile_table import PROFILE_KEY, ProfileTable
from tallyframe.sources.selectors import DaySource
from tallyframe.sources.warehouse import Warehouse
from tallyframe.storage import ObservedCounts, materialize, new_checkpoint_path

INTACT = "intact"
REWRITTEN = "rewritten"
REPUBLISHED = "republished"
REPROFILED = "reprofiled"


def quarantine_table(spark: SparkSession, path: str) -> DeliveryTable:
    """Return the table of corrupt files replaced by repairs, with each payload and error reason."""
    schema = StructType.fromDDL("file string, payload binary, reason string")
    return DeliveryTable(spark, path, schema, key=["file"])


def repair_outputs(
    warehouse: Warehouse, job: ProfileJob, table: ProfileTable, quarantine_path: str
) -> DataFrame:
    """Reconcile the job's table and files, and return the ``repair_action`` for each ``period``.

    Intact periods are not rewritten, so this is a no-op if the outputs already match. An
    interrupted repair is safe to retry. No run may write to the job's feed concurrently.
    """
    if isinstance(job.source, DaySource):
        raise InvalidOption(
            "bad_table", "a repair needs the whole table or query as its source"
        )
    spark = table.spark
    repair_id = f"repair-{uuid.uuid4().hex}"
    files = list_profile_files(spark, job.output_path, job.feed)
    files = files.withColumn("is_readable", is_readable(table.schema, PROFILE_KEY))
    action = F.col("repair_action")
    counts = ObservedCounts(
        **{name: F.count_if(action == name) for name in (REWRITTEN, REPUBLISHED)}
    )
    audit = _audit_outputs(table.standing([job.feed]).drop(DELIVERY), files)
    audit = materialize(counts.watch(audit), new_checkpoint_path(spark, "audit"))

    def filter_by_action(df: DataFrame, *actions: str) -> DataFrame:
        # Safe to broadcast: the audit has only one row per calendar period of a single feed.
        return df.join(
            F.broadcast(audit.filter(action.isin(*actions))), "period", "left_semi"
        )

    if counts[REPUBLISHED]:
        restored = deserialize(
            filter_by_action(files, REPUBLISHED), table.schema, PROFILE_KEY
        )
        table.deliver(restored, f"{repair_id}-files")
    if lost_periods := [
        row.period for row in audit.filter(action == REPROFILED).collect()
    ]:
        covered_keys = filter_by_action(files, REPROFILED).select(*table.key).distinct()
        table.publish(
            _recompute_profiles(warehouse, job, lost_periods),
            f"{repair_id}-source",
            covers=covered_keys,
        )
    if lost_periods or counts[REWRITTEN]:
        is_truncated = ~F.col("payload").cast("string").endswith("}\n")
        reason = F.when(is_truncated, "cut_off").otherwise("not_a_profile")
        unreadable = files.filter("NOT is_readable").withColumn("reason", reason)
        quarantine_table(spark, quarantine_path).deliver(unreadable, repair_id)
        current = table.standing([job.feed])
        write_profile_files(
            filter_by_action(current, REWRITTEN, REPROFILED), job.output_path
        )
    return audit


def _audit_outputs(profiles: DataFrame, files: DataFrame) -> DataFrame:
    """Choose each period's repair action by comparing hashes of its files and serialized rows."""
    line = F.when(
        F.col("segment_values").isNotNull(), F.concat("payload", F.lit(b"\n"))
    )
    expected = serialize(profiles, PROFILE_KEY).select("period", line.alias("payload"))
    combined = expected.withColumn("sign", F.lit(1)).unionByName(
        files.select("period", "payload", "is_readable", F.lit(-1).alias("sign")),
        allowMissingColumns=True,
    )
    digest = F.when(F.col("payload").isNotNull(), F.xxhash64("payload")).cast(
        "decimal(20)"
    )
    has_mismatch = F.sum(F.col("sign") * digest) != 0
    action = (
        F.when(F.max("sign") > 0, F.when(has_mismatch, REWRITTEN).otherwise(INTACT))
        .when(F.every("is_readable"), REPUBLISHED)
        .otherwise(REPROFILED)
    )
    return combined.groupBy("period").agg(action.alias("repair_action"))


def _recompute_profiles(
    warehouse: Warehouse, job: ProfileJob, periods: Sequence[datetime]
) -> DataFrame:
    (df, time_col), freq = read_validated_rows(warehouse, job), frequency(job.frequency)
    parse_options = {"unit": job.time_unit, "strict": job.strict_time}
    predicates = [
        (
            is_in_time_range(
                df, job.date_column, start, start + freq.width, **parse_options
            )
            if isinstance(freq, FixedWidth)
            else freq.label(time_col) == utc_literal(start)
        )
        for start in periods
    ]
    return build_job_profiles(job, df.filter(any_of(predicates)), time_col)
