"""Read and write tables as directories of CSV, JSON, ORC or Parquet files.

The default options are lossless: nulls, empty strings, leading and trailing whitespace, quotes,
line breaks and microseconds are preserved, so a profile doesn't depend on the input format.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyframe.errors import InvalidOption
from tallyframe.storage import exists

_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {
    "csv": {**_CSV_OPTIONS, **_TIMESTAMP_FORMAT_OPTIONS},
    "json": _TIMESTAMP_FORMAT_OPTIONS,
    "orc": {},
    "parquet": {},
}
_READ_OPTIONS = {
    # An empty field is null and a quoted empty field is an empty string. Spark distinguishes them
    # only if nullValue is non-empty, so use a random sentinel that won't appear in any file.
    "csv": {
        **_CSV_OPTIONS,
        "multiLine": "true",
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    },
    "json": {"mode": "FAILFAST"},
    "orc": {},
    "parquet": {},
}


def export_files(df: DataFrame, path: str, file_format: str) -> None:
    """Write ``df`` to a new directory, with options that round-trip through ``read_files``."""
    _validate_format(file_format)
    df.write.format(file_format).options(**_WRITE_OPTIONS[file_format]).save(path)


def read_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | str,
    **options: str,
) -> DataFrame:
    """Read a directory with an explicit schema, failing on any malformed record.

    Multiline CSV is not splittable and is read one file per task; pass ``multiLine="false"`` to
    split large files that have no embedded line breaks.
    """
    _validate_format(file_format)
    if not exists(spark, path):
        raise InvalidOption("missing_folder", f"no files at {path}")
    read_options = {**_READ_OPTIONS[file_format], **options}
    return (
        spark.read.format(file_format).schema(schema).options(**read_options).load(path)
    )


def read_file_stream(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | str,
    **options: str,
) -> DataFrame:
    """Stream files as they land in a directory, using the same options as ``read_files``."""
    _validate_format(file_format)
    read_options = {**_READ_OPTIONS[file_format], **options}
    return (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(**read_options)
        .load(path)
    )


def _validate_format(file_format: str) -> None:
    if file_format not in _READ_OPTIONS:
        raise InvalidOption(
            "unknown_format",
            f"format {file_format!r} is not one of {list(_READ_OPTIONS)}",
        )
