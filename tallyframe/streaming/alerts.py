"""Raise and clear alerts on daily profiles from streaming data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyframe.functions.columns import get_columns_by_type_class
from tallyframe.functions.periods import Frequency
from tallyframe.monitoring.rules import DATASET_KEYS, check_rules
from tallyframe.operators.profiling import profile
from tallyframe.sinks.deliveries import DeliveryTable
from tallyframe.streaming.job import StreamJob

_ALERT_COLUMNS = ("rule_id", "period", "observed", "n", "breach")


class RuleAlertStream(StreamJob):
    """Maintains a table of open alerts, one per rule and period whose metric is out of bounds.

    Each micro-batch re-evaluates only the profiles it changed. All numeric columns are profiled, so
    rules for other columns can be added on restart.
    """

    def __init__(
        self,
        stream: DataFrame,
        folder: str,
        date_column: str,
        rules: DataFrame,
        freq: str | Frequency = "D",
    ):
        super().__init__(stream, folder)
        numeric_columns = get_columns_by_type_class(stream, "integral", "fractional")
        profiles_df = profile(
            stream, date_column, freq, columns=numeric_columns, by=DATASET_KEYS
        )
        self._checks = check_rules(profiles_df, rules, numeric_columns).select(
            *_ALERT_COLUMNS
        )
        self.table = DeliveryTable(
            self.spark,
            f"{self.folder}/alerts",
            self._checks.schema,
            key=["rule_id", "period"],
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "alerts": self._upserting(self._checks, withdrawn=F.col("breach").isNull())
        }
