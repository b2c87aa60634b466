"""Read and write one ``.bin`` file per profile, for tools that fetch profiles individually.

Files are partitioned by feed and period under the output path and named by a hash of their segment.
Writing a period overwrites all its files, just as publishing it overwrites the whole period in the
table. Each profile therefore has one file, regardless of which runs produced it, and nothing else
under the path is modified.

Tasks write each file directly to its final directory using Arrow file systems. A retried task
writes the same bytes under the same name, so there is no need for a commit step that moves tens of
thousands of directories one by one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.serialization import deserialize, serialize
from tallyframe.session import add_package_to_worker_path
from tallyframe.sinks.folders import (
    folder_name,
    folder_name_expr,
    partition_overwrite_writer,
)
from tallyframe.sinks.profile_table import (
    FEED_KEY,
    PERIOD_KEY,
    PROFILE_KEY,
    to_published_schema,
    published_schema,
)
from tallyframe.storage import exists, resolve_uri

_SUFFIX = ".bin"


def write_profile_files(
    profiles: DataFrame, path: str, *, within: Sequence[str] = ()
) -> int:
    """Write each profile to its own file and return the number of files written.

    ``profiles`` must include ``org_id`` and ``dataset_id``. A row with only a feed and a period is
    a tombstone that deletes that period's files. ``within`` lists string columns to use as extra
    partition levels above the feed.
    """
    spark = profiles.sparkSession
    partition_by = [*within, *PERIOD_KEY]
    columns = published_schema().names
    has_published_schema = set(columns) <= set(profiles.columns)
    df = (profiles if has_published_schema else to_published_schema(profiles)).select(
        *within, *columns
    )
    # Opening files dominates the cost, so fix the partition count instead of basing it on data size.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    uri = resolve_uri(spark, path)
    add_package_to_worker_path(spark)
    if exists(spark, path):
        keys = df.select(*partition_by, "segment_values").distinct()
        expected_files = _with_file_location(keys, partition_by).select(
            *partition_by, "folder", "name"
        )
        folders = (
            expected_files.drop("name").repartition(num_partitions, "folder").distinct()
        )
        existing_files = folders.mapInArrow(
            partial(_list_files, uri), expected_files.schema
        )
        stale_partitions = (
            existing_files.join(expected_files, ["folder", "name"], "left_anti")
            .select(*partition_by)
            .distinct()
        )
        markers = stale_partitions.withColumn(
            "note", F.lit("earlier files were withdrawn")
        )
        partition_overwrite_writer(markers, partition_by).text(path)
    profile_rows = df.filter(F.col("column_name").isNotNull()).repartition(
        num_partitions, *PROFILE_KEY
    )
    files = _with_file_location(
        serialize(profile_rows, PROFILE_KEY, routed_by=within), partition_by
    )
    write_batches = partial(_write_files, uri)
    return (
        files.select("folder", "name", "payload")
        .mapInArrow(write_batches, "name string")
        .count()
    )


def _with_file_location(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Add the ``folder`` and ``name`` of each row's file, and format ``period`` as in the path."""
    label = F.translate(F.col("period").cast("string"), " :", "T-")
    path_parts = (
        F.concat(F.lit(f"{column}="), folder_name_expr(F.col(column)))
        for column in partition_by
    )
    name = F.concat(F.sha2(F.to_json("segment_values"), 224), F.lit(_SUFFIX))
    labelled = df.withColumn("period", label)
    return labelled.withColumns({"folder": F.concat_ws("/", *path_parts), "name": name})


def _list_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = FileSystem.from_uri(uri)
    for batch in batches:
        row_indices, names = [], []
        for row_index, folder in enumerate(batch["folder"].to_pylist()):
            file_infos = file_system.get_file_info(
                FileSelector(f"{root}/{folder}", True)
            )
            names += [
                file.base_name
                for file in file_infos
                if file.base_name.endswith(_SUFFIX)
            ]
            row_indices += [row_index] * (len(names) - len(row_indices))
        if names:
            yield batch.take(row_indices).append_column("name", pa.array(names))


def _write_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = FileSystem.from_uri(uri)
    for batch in batches:
        for folder, name, payload in zip(*batch.columns):
            # Write to a hidden temp file and rename it, so readers never see a partial file.
            temp_path = f"{root}/{folder}/.{uuid.uuid4().hex}"
            file_system.create_dir(f"{root}/{folder}")
            with file_system.open_output_stream(temp_path) as stream:
                stream.write(payload.as_py() + b"\n")
            file_system.move(temp_path, f"{root}/{folder}/{name}")
        yield batch.select(["name"])


def _file_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader that finds ``.bin`` files recursively."""
    return spark.read.options(recursiveFileLookup="true", pathGlobFilter=f"*{_SUFFIX}")


def list_profile_files(
    spark: SparkSession, path: str, feed: Mapping[str, str]
) -> DataFrame:
    """List each ``file`` of a feed with its binary ``payload`` and the period from its path."""
    folder = "/".join(
        [path, *(f"{name}={folder_name(feed[name])}" for name in FEED_KEY)]
    )
    files = _file_reader(spark).load(
        [folder] if exists(spark, folder) else [], "binaryFile"
    )
    period_pattern = r"^.*/period=([\d-]+T\d\d)-(\d\d)-([\d.]+)/[^/]*$"
    label = F.regexp_replace("path", period_pattern, "$1:$2:$3")
    return files.filter(F.col("path").rlike(period_pattern)).select(
        *(F.lit(feed[name]).alias(name) for name in FEED_KEY),
        label.cast("timestamp_ntz").alias("period"),
        F.col("path").alias("file"),
        F.col("content").alias("payload"),
    )


def read_profile_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the profiles in all ``.bin`` files under ``path``, using only the file contents."""
    lines = _file_reader(spark).text([path] if exists(spark, path) else [])
    payloads = lines.select(F.col("value").cast("binary").alias("payload"))
    schema = published_schema()
    return deserialize(payloads, schema, PROFILE_KEY).select(*schema.names)
