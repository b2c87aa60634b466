"""Track the keys and types discovered in a stream of JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyframe.functions.columns import column
from tallyframe.operators.json_lines import discover_json_types, is_bad_line
from tallyframe.sinks.deliveries import DeliveryTable
from tallyframe.streaming.job import StreamJob


class JsonLandingStream(StreamJob):
    """Maintains the result of ``discover_json_types`` and quarantines malformed lines.

    JSON keys are stored as rows rather than columns, so a new key needs no restart or code change.
    """

    def __init__(
        self, stream: DataFrame, folder: str, line_column: str, arrival_column: str
    ):
        super().__init__(stream, folder)
        self._types = discover_json_types(stream, line_column, arrival_column)
        self._bad_lines = stream.filter(is_bad_line(column(line_column)))
        key = ["column_name", "type_class"]
        self.table = DeliveryTable(
            self.spark, f"{self.folder}/types", self._types.schema, key=key
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "types": self._upserting(self._types),
            "quarantine": self._appending(self._bad_lines, "quarantine"),
        }

    def quarantine(self) -> DataFrame:
        """Return each quarantined line exactly once, with all of its original columns."""
        return self._side_table(self._bad_lines, "quarantine")
