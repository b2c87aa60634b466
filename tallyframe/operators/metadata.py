"""Free-form string metadata attached to a profile, such as its author.

A row's ``metadata`` is a map or, in uploads, an array of key-value pairs. Merging keeps the
maximum value for each key and ignores pairs with a null key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from tallyframe.functions.columns import string_map_literal
from tallyframe.version import INTEGRATION, INTEGRATION_VERSION

INTEGRATION_METADATA = {
    "integration": INTEGRATION,
    "integration_version": INTEGRATION_VERSION,
}


def add_integration_metadata(
    profiles: DataFrame, extra: Mapping[str, str] | None = None
) -> DataFrame:
    """Upsert ``INTEGRATION_METADATA`` and any ``extra`` entries into the metadata map."""
    entries = {**(extra or {}), **INTEGRATION_METADATA}
    metadata = string_map_literal(entries)
    if "metadata" in profiles.columns:
        other_entries = F.map_filter("metadata", lambda key, _: ~key.isin(*entries))
        metadata = F.coalesce(F.map_concat(other_entries, metadata), metadata)
    return profiles.withColumn("metadata", metadata)


def merge_metadata(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one merged ``metadata`` map per group of ``keys``.

    Entries are deduplicated before they are collected, so a map holds each distinct key once
    regardless of the group's size.
    """
    entry = F.when(F.col("meta_key").isNotNull(), F.struct("meta_key", "meta_value"))
    return (
        _max_metadata_values(df, keys)
        .groupBy(*keys)
        .agg(F.map_from_entries(F.sort_array(F.collect_list(entry))).alias("metadata"))
    )


def merge_metadata_entries(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return merged metadata and ``INTEGRATION_METADATA`` as ``meta_key``/``meta_value`` rows."""
    other_entries = _max_metadata_values(df, keys).filter(
        ~F.col("meta_key").isin(*INTEGRATION_METADATA)
    )
    return other_entries.union(
        df.select(*keys)
        .distinct()
        .select("*", F.explode(string_map_literal(INTEGRATION_METADATA)))
    )


def _max_metadata_values(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    is_map = isinstance(df.schema["metadata"].dataType, MapType)
    entries = F.explode_outer("metadata") if is_map else F.inline_outer("metadata")
    return (
        df.select(*keys, entries.alias("meta_key", "meta_value"))
        .groupBy(*keys, "meta_key")
        .agg(F.max("meta_value").alias("meta_value"))
    )
