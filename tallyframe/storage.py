"""Utilities for the shared file system and for intermediate tables that survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def _locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists, on any file system that Spark can read."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` as Spark would and return a fully qualified, Arrow-compatible URI."""
    file_system, hadoop_path = _locate(spark, path)
    return re.sub(
        "^s3a:", "s3:", file_system.makeQualified(hadoop_path).toUri().toASCIIString()
    )


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it doesn't exist."""
    file_system, hadoop_path = _locate(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def create_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    file_system, hadoop_path = _locate(spark, path)
    file_system.mkdirs(hadoop_path)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``), optional only in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallyframe-"))
    return spark.sparkContext.getCheckpointDir()


def new_checkpoint_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return (
        f"{get_checkpoint_dir(spark).rstrip('/')}/tallyframe-{label}-{uuid.uuid4().hex}"
    )


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a temporary directory on shared storage and delete it recursively on exit."""
    temp_dir = new_checkpoint_path(spark, label)
    file_system, hadoop_path = _locate(spark, temp_dir)
    file_system.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        file_system.delete(hadoop_path, True)


def materialize(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to a new Parquet table and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate
    size statistics, so it broadcasts the result only if it is small.
    """
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class ObservedCounts:
    """Collects metrics while a DataFrame is written, avoiding a second pass over the data.

    Observe after the last shuffle, where Spark counts each task once even if it is retried.
    """

    def __init__(self, **counts: Column):
        self._counts = counts
        self._observation = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        """Attach the observation to ``df``. Metrics are available once the result is written."""
        metrics = (count.alias(name) for name, count in self._counts.items())
        return df.observe(self._observation, *metrics)

    def __getitem__(self, name: str) -> int:
        # Spark reports no metrics for a subplan that it pruned as empty.
        if not self._observation._jo.getRow().length():
            return 0
        return self._observation.get[name] or 0
