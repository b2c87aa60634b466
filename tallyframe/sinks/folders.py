"""Safe partition directory names and partitioned writers for arbitrary string values."""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

# Listed explicitly, because Java regexes match a character list much faster than a union of ranges.
_SAFE_CHARS = f"{string.ascii_letters}{string.digits}_.,-"
_UNSAFE_CHARS_PATTERN = f"[^{_SAFE_CHARS}]+"
_READABLE_LENGTH = 64
_DIGEST_LENGTH = 24


def folder_name(value: str) -> str:
    """Return ``value`` if it is short and path-safe; otherwise a sanitized prefix and a hash."""
    prefix = re.sub(_UNSAFE_CHARS_PATTERN, "_", value)[:_READABLE_LENGTH]
    digest = hashlib.sha256(value.encode()).hexdigest()[:_DIGEST_LENGTH]
    return value if value and value == prefix else f"{prefix}~{digest}"


def folder_name_expr(value: Column) -> Column:
    """Return the column expression equivalent of ``folder_name``."""
    prefix = F.substring(
        F.regexp_replace(value, _UNSAFE_CHARS_PATTERN, "_"), 1, _READABLE_LENGTH
    )
    digest = F.substring(F.sha2(value, 256), 1, _DIGEST_LENGTH)
    is_safe = value.rlike(rf"\A[{_SAFE_CHARS}]{{1,{_READABLE_LENGTH}}}\z")
    return F.when(is_safe, value).otherwise(F.concat(prefix, F.lit("~"), digest))


def partitioned_writer(df: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
    """Return a writer partitioned by sanitized string columns, which the data files don't store."""
    sanitized = df.withColumns(
        {name: folder_name_expr(F.col(name)) for name in partition_by}
    )
    return sanitized.write.partitionBy(*partition_by)


def partition_overwrite_writer(
    df: DataFrame, partition_by: Sequence[str]
) -> DataFrameWriter:
    """Return a writer that overwrites only the partitions in ``df``, once all tasks succeed."""
    writer = partitioned_writer(df, partition_by)
    return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
