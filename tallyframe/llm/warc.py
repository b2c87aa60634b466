"""Write web pages to WARC archives with payload deduplication, and read them back.

Tasks stream records directly to ``.warc.gz`` files in a directory shared by all executors, on any
file system that both Spark and Arrow support. Each task attempt writes to unique file names, and a
file becomes visible only once Spark commits it to the manifest, so orphaned files from a lost
executor are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyframe.functions.columns import column
from tallyframe.functions.event_time import event_time, utc_literal
from tallyframe.llm.batches import SLICE_BYTES
from tallyframe.llm.columns import text_of
from tallyframe.llm.warc_records import Capture, decode, encode, iter_gzip_members
from tallyframe.operators.joins import LookupJoiner
from tallyframe.session import add_package_to_worker_path
from tallyframe.storage import resolve_uri, materialize, temporary_folder

_MANIFEST_SCHEMA = pa.schema(
    {"file": pa.string(), "records": pa.int64(), "bytes": pa.int64()}
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.timestamp("us"),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_BUFFER_BYTES = 2**20
_BATCH_ROWS = 256


def _with_originals(captures: DataFrame, min_bytes: int, path: str) -> DataFrame:
    """Return each capture with its payload and the ``original`` capture it revisits, if any."""
    keyed = captures.withColumn("content", F.sha2("payload", 256))
    sort_key = F.struct(F.col("page_id").isNull().alias("unnamed"), *Capture._fields)
    groups = keyed.where(F.length("payload") >= min_bytes).groupBy("content")
    duplicate_groups = groups.agg(
        F.min(sort_key).alias("first"), F.count("*").alias("n")
    ).where("n > 1")
    originals = duplicate_groups.select(
        "content",
        *(F.col("first")[name].alias(f"first_{name}") for name in Capture._fields),
    )
    joined = LookupJoiner(keyed, ["content"]).join_computed(originals, path, "left")
    capture = F.struct(*Capture._fields)
    first_capture = F.struct(
        *(F.col(f"first_{name}").alias(name) for name in Capture._fields)
    )
    original = F.when(
        F.col("first_url").isNotNull() & (capture != first_capture), first_capture
    )
    return joined.select(
        capture.alias("capture"), "payload", original.alias("original")
    )


def _encode_records(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            for row in batch.slice(start, _BATCH_ROWS).to_pylist():
                original = row["original"] and Capture(**row["original"])
                yield encode(Capture(**row["capture"]), row["payload"], original)


def _write_files(
    uri: str, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, folder = FileSystem.from_uri(uri)
    records = _encode_records(batches)
    for first_record in records:
        file_name = f"{uuid.uuid4().hex}.warc.gz"
        num_records = 0
        num_bytes = 0
        file_system.create_dir(folder)
        with file_system.open_output_stream(
            f"{folder}/{file_name}", None, _BUFFER_BYTES
        ) as stream:
            for record in chain([first_record], records):
                num_records, num_bytes = num_records + 1, num_bytes + stream.write(
                    record
                )
                if num_bytes >= file_bytes:
                    break
        yield pa.record_batch(
            [[file_name], [num_records], [num_bytes]], _MANIFEST_SCHEMA
        )


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    time_column: str | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = 256 * 2**20,
) -> DataFrame:
    """Write one record per page to a new ``folder``, and return the file manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest integer id is written as a response and the others as revisits. Ties are broken by time
    and then URL, both ascending, and null ids sort last. Rows that match on all of these are the
    same capture, written once per row. Files roll over on reaching ``file_bytes``; payloads are
    never split or truncated.

    A null payload is written as empty, a null or empty URL as ``about:blank``, and a missing time
    as the Unix epoch. Spaces and control characters in URLs are percent-encoded. Other columns are
    ignored, and empty input produces no archive files.
    """
    spark = pages.sparkSession
    capture_time = event_time(pages, time_column) if time_column else F.lit(None)
    captures = pages.select(
        column(id_column).cast("long").alias("page_id"),
        F.coalesce(capture_time, utc_literal("1970-01-01")).alias("captured_at"),
        F.coalesce(
            F.nullif(text_of(url_column), F.lit("")), F.lit("about:blank")
        ).alias("url"),
        F.coalesce(column(payload_column).cast("binary"), F.lit(b"")).alias("payload"),
    )
    add_package_to_worker_path(spark)
    write_partition = partial(
        _write_files, resolve_uri(spark, f"{folder}/archives"), file_bytes
    )
    with temporary_folder(spark, "originals") as temp_dir:
        records = _with_originals(captures, min_revisit_bytes, f"{temp_dir}/originals")
        manifest = records.mapInArrow(
            write_partition, from_arrow_schema(_MANIFEST_SCHEMA)
        )
        return materialize(manifest, f"{folder}/manifest")


def _read_files(
    uri: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, folder = FileSystem.from_uri(uri)
    for file_name in chain.from_iterable(
        batch["file"].to_pylist() for batch in batches
    ):
        rows, buffered_bytes = [], 0
        with file_system.open_input_stream(
            f"{folder}/{file_name}", None, _BUFFER_BYTES
        ) as stream:
            for offset, length, record in iter_gzip_members(stream):
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
                if capture := decode(record):
                    rows.append(
                        capture
                        | {"file": file_name, "offset": offset, "length": length}
                    )
                    buffered_bytes += len(record)
        yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(files: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Read ``.warc.gz`` archives from any crawler as one row per capture, using one task per file.

    The ``file`` column of ``files`` lists paths relative to ``folder``; nulls and duplicates are
    ignored. Response, resource and revisit records are captures; all other records are skipped.

    ``payload_bytes`` and ``payload_digest`` describe the full payload as transmitted, including for
    revisits that declare them. A revisit's ``payload`` is null, and its ``refers_to`` is the
    response's page id. Only archives from ``write_warc`` have page ids. ``file``, ``offset`` and
    ``length`` locate the record's gzip member. A corrupt or truncated record fails the read.
    """
    spark = files.sparkSession
    file_names = files.select("file").dropna()
    schema = (
        _RECORD_SCHEMA.append(pa.field("payload", pa.binary()))
        if payloads
        else _RECORD_SCHEMA
    )
    add_package_to_worker_path(spark)
    read_partition = partial(_read_files, resolve_uri(spark, folder), schema)
    partitioned = file_names.repartitionByRange(
        max(file_names.count(), 1), "file"
    ).distinct()
    return partitioned.mapInArrow(
        read_partition, from_arrow_schema(schema, prefer_timestamp_ntz=True)
    )


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the files that ``write_warc`` committed to ``folder``. See ``read_archives``."""
    manifest = spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).parquet(
        f"{folder}/manifest"
    )
    return read_archives(manifest, f"{folder}/archives", payloads)
