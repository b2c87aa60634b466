"""Incrementally profile a stream, storing aggregation state rather than raw rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyframe.errors import InvalidOption
from tallyframe.functions.columns import column
from tallyframe.functions.event_time import event_time
from tallyframe.functions.periods import FixedWidth, Frequency, frequency
from tallyframe.operators.merging import merge
from tallyframe.operators.metadata import add_integration_metadata
from tallyframe.operators.profiling import profile
from tallyframe.operators.segments import Segmentation, segment_columns
from tallyframe.operators.state import COUNTS, STATE_TYPES, key_columns
from tallyframe.sinks.deliveries import DeliveryTable
from tallyframe.streaming.job import StreamJob
from tallyframe.streaming.repeats import deduplicate_stream


class ProfileStream(StreamJob):
    """Upserts the profiles each micro-batch changed. Late rows update their event-time period.

    Takes the same arguments as ``profile``. With ``unique_by``, rows are deduplicated on those
    columns however far apart they arrive, at the cost of keeping every key in state.
    """

    def __init__(
        self,
        stream: DataFrame,
        folder: str,
        date_column: str,
        freq: str | Frequency = "D",
        *,
        segments: Segmentation = None,
        columns: Sequence[str] | None = None,
        by: Sequence[str] = (),
        unique_by: Sequence[str] = (),
    ):
        super().__init__(stream, folder)
        if columns is not None:
            required_columns = [
                date_column,
                *segment_columns(segments),
                *columns,
                *by,
                *unique_by,
            ]
            stream = stream.select(*map(column, dict.fromkeys(required_columns)))
        if unique_by:
            stream = deduplicate_stream(stream, unique_by)
        profiles_df = profile(
            stream, date_column, freq, segments=segments, columns=columns, by=by
        )
        self._profiles = add_integration_metadata(profiles_df)
        self.table = DeliveryTable(
            self.spark,
            f"{self.folder}/profiles",
            self._profiles.schema,
            key=key_columns(profiles_df),
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"profiles": self._upserting(self._profiles)}


class ClosedPeriodStream(ProfileStream):
    """Profiles fixed-width periods, excluding rows that arrive ``grace`` or more after period end.

    Lateness is based on each row's ``arrival_column`` rather than a watermark, so the result
    doesn't depend on batch boundaries or replays. Late rows are saved unchanged for backfill.
    """

    def __init__(
        self,
        stream: DataFrame,
        folder: str,
        date_column: str,
        arrival_column: str,
        freq: str | Frequency = "H",
        grace: timedelta = timedelta(hours=2),
        *,
        columns: Sequence[str] | None = None,
    ):
        freq = frequency(freq)
        if not isinstance(freq, FixedWidth):
            raise InvalidOption(
                "unknown_frequency", "closing periods need a fixed width, such as H"
            )
        cutoff_time = freq.label(event_time(stream, date_column)) + F.lit(
            freq.width + grace
        )
        is_late = F.coalesce(
            event_time(stream, arrival_column) >= cutoff_time, F.lit(False)
        )
        self._late_rows = stream.filter(is_late)
        super().__init__(
            stream.withColumn("is_late", is_late),
            folder,
            date_column,
            freq,
            columns=columns or stream.columns,
            by=["is_late"],
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            **super().writers(),
            "late_rows": self._appending(self._late_rows, "late_rows"),
        }

    def read(self) -> DataFrame:
        """Return the profiles of on-time rows, with each period's ``late_rows`` count."""
        profiles_df = self.table.read().drop("metadata")
        is_on_time = ~F.col("is_late")
        on_time_stats = {
            name: F.when(is_on_time, F.col(name)).otherwise(
                0 if name in COUNTS else None
            )
            for name in profiles_df.columns
            if name in STATE_TYPES
        }
        with_late_counts_df = profiles_df.withColumn(
            "late_rows", F.when(is_on_time, 0).otherwise(F.col("n"))
        )
        return merge(
            with_late_counts_df.withColumns(on_time_stats).drop("is_late"),
            summed=["late_rows"],
        )

    def late_rows(self) -> DataFrame:
        """Return the rows that arrived after their period closed."""
        return self._side_table(self._late_rows, "late_rows")
