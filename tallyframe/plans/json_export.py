"""Profile a directory of JSON export files, quarantining lines that fail schema validation."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyframe.functions.event_time import event_time
from tallyframe.functions.periods import frequency
from tallyframe.operators.profiling import profile
from tallyframe.operators.segments import UNSEGMENTED
from tallyframe.sinks.deliveries import DELIVERY, DeliveryTable
from tallyframe.sinks.profile_table import FEED_KEY, ProfileTable
from tallyframe.sources.json_records import validate_records
from tallyframe.storage import ObservedCounts, materialize, temporary_folder

log = logging.getLogger(__name__)

_QUARANTINE_COLUMNS = ("file_name", "raw_line", "reason")


@dataclass(frozen=True)
class ExportOutcome:
    """Counts of lines excluded from profiling: invalid lines and valid lines with no event time."""

    bad_lines: int
    lines_without_time: int


@dataclass(frozen=True)
class JsonExportJob:
    """Publish profiles of the valid lines under ``input_path`` and quarantine the invalid ones.

    ``schema`` declares the fields; see ``validate_records`` for the validation rules. Runs with the
    same ``run_name`` overwrite each other's profiles and quarantined lines.
    """

    input_path: str
    schema: StructType
    date_column: str
    org_id: str
    dataset_id: str
    quarantine_path: str
    frequency: str = "D"
    run_name: str = "export"

    def quarantine(self, spark: SparkSession) -> DeliveryTable:
        """Return the table of raw invalid lines, each with its file name and rejection reason."""
        schema = StructType(
            [StructField(name, StringType()) for name in _QUARANTINE_COLUMNS]
        )
        return DeliveryTable(spark, self.quarantine_path, schema)

    def run(self, table: ProfileTable) -> ExportOutcome:
        """Run the job, parsing each line once into a typed table that feeds both outputs."""
        spark = table.spark
        freq = frequency(self.frequency).alias
        lines_df = spark.read.text(self.input_path).select(
            "_metadata.file_name", "value"
        )
        quarantine_record = F.struct(
            "file_name", F.col("value").alias("raw_line"), "reason"
        )
        parsed_df = validate_records(lines_df, "value", self.schema).select(
            "record.*",
            F.when(F.col("reason").isNotNull(), quarantine_record).alias("_rejected"),
        )
        time_col = event_time(parsed_df, self.date_column)
        metrics = ObservedCounts(
            lines=F.count("*"), bad=F.count("_rejected"), timed=F.count(time_col)
        )
        with temporary_folder(spark, "json-export") as temp_dir:
            parsed_df = materialize(metrics.watch(parsed_df), f"{temp_dir}/lines")
            invalid_df = parsed_df.filter(F.col("_rejected").isNotNull()).select(
                "_rejected.*"
            )
            self.quarantine(spark).deliver(invalid_df, self.run_name)
            profiles_df = profile(parsed_df, time_col, freq, columns=self.schema.names)
            key_values = (
                self.org_id,
                self.dataset_id,
                freq,
                UNSEGMENTED,
                self.run_name,
            )
            run_key = dict(zip([*FEED_KEY, DELIVERY], key_values))
            output_df = profiles_df.withColumns(
                {name: F.lit(value) for name, value in run_key.items()}
            )
            table.publish_runs(output_df, [run_key])
        outcome = ExportOutcome(
            metrics["bad"], metrics["lines"] - metrics["bad"] - metrics["timed"]
        )
        if outcome.bad_lines or outcome.lines_without_time:
            log.warning(
                "some lines under %s are in no profile: %s", self.input_path, outcome
            )
        return outcome
