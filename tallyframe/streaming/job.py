"""Common streaming job logic: checkpointing, restarts, and upserts into a result table."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyframe.session import settings
from tallyframe.sinks.deliveries import DeliveryTable

# There is no watermark, because late data is always accepted. RocksDB keeps state off-heap, and
# changelog checkpointing uploads only each batch's changes. Tracking the number of state rows
# would cost a read per write.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Compact the result table after this many batches to keep reads cheap.
BATCHES_PER_REWRITE = 100


def write_batch(
    table: DeliveryTable,
    rows: DataFrame,
    batch_id: int,
    withdrawn: Column | bool = False,
) -> str:
    """Write a micro-batch idempotently (a replay overwrites it) and return the delivery name."""
    delivery_name = f"batch-{batch_id}"
    if batch_id and batch_id % BATCHES_PER_REWRITE == 0:
        table.rewrite(without=delivery_name)
    table.deliver(rows, delivery_name, withdrawn=withdrawn, sequence=batch_id)
    return delivery_name


class StreamJob(ABC):
    """Base class for streaming jobs that store checkpoints and tables in a shared ``folder``.

    Restarting with the same folder resumes from the checkpoint with exactly-once semantics.
    Subclasses set ``table`` to their result table.
    """

    table: DeliveryTable

    def __init__(self, stream: DataFrame, folder: str):
        self.spark = stream.sparkSession
        self.stream = stream
        self.folder = folder.rstrip("/")

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    def start(
        self, state_partitions: int | None = None, **trigger: Any
    ) -> list[StreamingQuery]:
        """Start the job with a trigger such as ``processingTime="1 minute"``.

        ``state_partitions`` defaults to the session's shuffle partitions and can't change after the
        first start. Each query copies the session config, so the original is restored afterwards.
        """
        stream_conf = {
            name: self.spark.conf.get(name, value)
            for name, value in STATE_SETTINGS.items()
        }
        if state_partitions:
            stream_conf["spark.sql.shuffle.partitions"] = str(state_partitions)
        queries = []
        with settings(self.spark, stream_conf):
            for name, writer in self.writers().items():
                writer = writer.option(
                    "checkpointLocation", f"{self.folder}/progress/{name}"
                )
                queries.append(
                    (writer.trigger(**trigger) if trigger else writer).start()
                )
        return queries

    def catch_up(self, state_partitions: int | None = None) -> None:
        """Process all available data, then stop."""
        queries = self.start(state_partitions, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def read(self) -> DataFrame:
        """Read the current contents of the result table."""
        return self.table.read()

    def _upserting(
        self, updates_df: DataFrame, withdrawn: Column | bool = False
    ) -> DataStreamWriter:
        """Return a writer that upserts a streaming aggregation's updates into the result table."""
        return updates_df.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, batch_id: write_batch(
                self.table, batch_df, batch_id, withdrawn
            )
        )

    def _appending(self, rows: DataFrame, name: str) -> DataStreamWriter:
        """Return a writer that appends each row exactly once to the side table ``name``."""
        return rows.writeStream.format("parquet").option(
            "path", f"{self.folder}/{name}"
        )

    def _side_table(self, rows: DataFrame, name: str) -> DataFrame:
        return self.spark.read.schema(rows.schema).parquet(f"{self.folder}/{name}")
