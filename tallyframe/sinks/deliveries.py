"""Parquet tables with idempotent writes, so failed jobs can be retried safely.

Rows are written in named batches called *deliveries*, each in its own partition. Reusing a name
overwrites only that partition, so a retry adds no duplicates and a crash can only affect data that
the retry overwrites. If the table has a key, the latest delivery containing a key supersedes older
rows with that key. This supports upserts and deletes without rewriting earlier files, and without
partitioning by period, which would split an hourly history into tens of thousands of small files.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from tallyframe.errors import InvalidOption
from tallyframe.operators.joins import LookupJoiner, join_on_keys
from tallyframe.sinks.folders import (
    folder_name,
    partitioned_writer,
    partition_overwrite_writer,
)
from tallyframe.storage import (
    exists,
    list_directory,
    create_directory,
    new_checkpoint_path,
)

log = logging.getLogger(__name__)

DELIVERY = "delivery"
_SEQUENCE = "_sequence"
_TOMBSTONE_COLUMN = "_withdrawn"
_ABSORBED = "_absorbed"
_GENERATION_PREFIX = "generation-"

# Compaction (``rewrite``) reserves two deliveries: the rows, and a receipt per compacted delivery.
_REWRITTEN, _RECEIPTS = "rewritten", "receipts"
_MIN_SEQUENCE = -1

Partition = Mapping[str, str]


def _delivery_metadata_columns(
    name: str | Column, withdrawn: Column | bool, sequence: int
) -> list[Column]:
    return [
        F.lit(name).alias(DELIVERY),
        F.lit(withdrawn).alias(_TOMBSTONE_COLUMN),
        F.lit(sequence).cast("bigint").alias(_SEQUENCE),
    ]


class DeliveryTable:
    """A table with ``schema`` at ``path``, with an optional ``key`` and string partition columns.

    When filtering by partition columns or ``delivery``, specifying the leading columns enables
    partition pruning, so other directories aren't listed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        *,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ):
        if key and not set(partition_by) <= set(key):
            raise InvalidOption(
                "bad_columns", "a table's key must include its partition columns"
            )
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = list(key)
        self._partitions = [*partition_by, DELIVERY]
        # Directory names may be truncated, so the data files store the full partition values.
        self._in_full = {name: f"_full_{name}" for name in self._partitions}
        string_columns = [DELIVERY, _ABSORBED, *self._in_full.values()]
        self._stored_schema = (
            StructType(
                [*schema, *(StructField(name, StringType()) for name in string_columns)]
            )
            .add(_SEQUENCE, LongType())
            .add(_TOMBSTONE_COLUMN, BooleanType())
        )

    def deliver(
        self,
        rows: DataFrame,
        name: str | Column,
        *,
        withdrawn: Column | bool = False,
        sequence: int | None = None,
    ) -> None:
        """Write ``rows`` as delivery ``name``, overwriting any earlier delivery with that name.

        In a table without a key, a compacted delivery can no longer be overwritten. Writing it
        again would duplicate its rows, so it is skipped with a warning.

        Args:
            name: the delivery name; keyed tables also accept a per-row column expression.
            withdrawn: marks tombstones, which supersede older rows with the same key and are
                excluded from ``read``.
            sequence: the sequence number that orders deliveries; by default after all others.
        """
        if isinstance(name, str) and name in (_REWRITTEN, _RECEIPTS):
            raise InvalidOption(
                "bad_delivery", f"the name {name!r} is kept for rewrites"
            )
        if not self.key and self._has_absorbed(name):
            log.warning(
                "skipped delivery %r: a rewrite of %s has absorbed it", name, self.path
            )
            return
        root = self._folder(self._generation())
        if sequence is None:
            sequence = self._next_sequence(root) if self.key else 0
        stored = rows.select(
            *self.schema.names, *_delivery_metadata_columns(name, withdrawn, sequence)
        )
        if not self.key and self._partitions == [DELIVERY]:
            # Add a tombstone so that an empty delivery still overwrites its existing partition.
            tombstone = self.spark.range(1, numPartitions=1).select(
                _delivery_metadata_columns(name, True, sequence)
            )
            stored = stored.unionByName(tombstone, allowMissingColumns=True)
        partition_overwrite_writer(
            self._with_full_values(stored), self._partitions
        ).parquet(root)

    def read(self, *, without: str | None = None, **partition: str) -> DataFrame:
        """Return the current rows, as if delivery ``without`` (if given) had not been written."""
        stored = self._stored([partition])
        if without is not None:
            stored = stored.filter(F.col(DELIVERY) != without)
        return (
            self._unhidden(stored, stored)
            .filter(~F.col(_TOMBSTONE_COLUMN))
            .select(*self.schema.names)
        )

    def delivered(
        self, names: Sequence[str] | None = None, within: Iterable[Partition] = ({},)
    ) -> DataFrame:
        """Return rows as written, with their ``delivery``, for the named deliveries or for all."""
        if names is not None:
            within = [
                {**partition, DELIVERY: name} for partition in within for name in names
            ]
        return (
            self._stored(within)
            .filter(~F.col(_TOMBSTONE_COLUMN))
            .select(*self.schema.names, DELIVERY)
        )

    def standing(self, deliveries: Sequence[Partition]) -> DataFrame:
        """Return the rows of ``deliveries`` that haven't been superseded, including tombstones."""
        df = self._stored(deliveries)
        if df.inputFiles():
            parent_partitions = [
                {k: v for k, v in spec.items() if k != DELIVERY} for spec in deliveries
            ]
            df = self._unhidden(df, self._stored(parent_partitions))
        return df.select(*self.schema.names, DELIVERY)

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        *,
        without: str | None = None,
    ) -> None:
        """Compact all deliveries into one, applying ``transform`` to the current rows.

        Rows are written to a new generation directory, which becomes current only once Spark writes
        its ``_SUCCESS`` marker, so an interrupted run leaves the table unchanged. Concurrent writes
        are not allowed. Delivery ``without`` is excluded, for a caller about to write it again.
        """
        df = transform(self.read(without=without))
        rewritten = df.select(
            *self.schema.names,
            *_delivery_metadata_columns(_REWRITTEN, False, _MIN_SEQUENCE),
        )
        if not self.key:
            names = self._stored([{}]).select(
                F.coalesce(_ABSORBED, DELIVERY).alias(_ABSORBED)
            )
            receipts = names.filter(~F.col(_ABSORBED).eqNullSafe(without)).distinct()
            receipts = receipts.select(
                "*", *_delivery_metadata_columns(_RECEIPTS, True, _MIN_SEQUENCE)
            )
            receipts = receipts.withColumns(
                dict.fromkeys(self._partitions, F.lit(_RECEIPTS))
            )
            rewritten = rewritten.unionByName(receipts, allowMissingColumns=True)
        (
            partitioned_writer(self._with_full_values(rewritten), self._partitions)
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .parquet(self._folder(max(self._generations(), default=0) + 1))
        )

    def retired_folders(self) -> list[str]:
        """Return the directories of older generations, whether compacted or incomplete.

        They are retained for in-flight readers; the table's owner can delete them at any later
        time.
        """
        current = self._generation()
        return [
            self._folder(generation)
            for generation in self._generations()
            if generation < current
        ]

    def _folder(self, generation: int) -> str:
        return f"{self.path}/{_GENERATION_PREFIX}{generation}"

    def _generations(self) -> list[int]:
        names = [
            name
            for name in list_directory(self.spark, self.path)
            if name.startswith(_GENERATION_PREFIX)
        ]
        return sorted(int(name.removeprefix(_GENERATION_PREFIX)) for name in names)

    def _generation(self) -> int:
        for generation in reversed(self._generations()):
            if generation and exists(
                self.spark, f"{self._folder(generation)}/_SUCCESS"
            ):
                return generation
        return 0

    def _next_sequence(self, root: str) -> int:
        """Record and return a time-based sequence number that increases even under clock skew."""
        used_sequences = map(int, list_directory(self.spark, f"{root}/_sequences"))
        sequence = max(time.time_ns(), max(used_sequences, default=0) + 1)
        create_directory(self.spark, f"{root}/_sequences/{sequence}")
        return sequence

    def _has_absorbed(self, name: str) -> bool:
        if not self._generation():
            return False
        receipts = self._stored([dict.fromkeys(self._partitions, _RECEIPTS)])
        return not receipts.filter(F.col(_ABSORBED) == name).isEmpty()

    def _with_full_values(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(
            {full_name: F.col(name) for name, full_name in self._in_full.items()}
        )

    def _stored(self, partitions: Iterable[Partition]) -> DataFrame:
        """Read all stored rows in any of ``partitions``, which must specify the same columns."""
        root, folders, partitions = (
            self._folder(self._generation()),
            set(),
            list(partitions),
        )
        filter_columns = list(partitions[0]) if partitions else []
        leading_columns = list(takewhile(filter_columns.__contains__, self._partitions))
        for partition in partitions:
            path_parts = (
                f"{name}={folder_name(partition[name])}" for name in leading_columns
            )
            folders.add("/".join([root, *path_parts]))
        existing_folders = sorted(
            folder for folder in folders if exists(self.spark, folder)
        )
        reader = self.spark.read.schema(self._stored_schema)
        df = (reader.option("basePath", root) if existing_folders else reader).parquet(
            *existing_folders
        )
        df = df.withColumns(
            {name: F.col(full_name) for name, full_name in self._in_full.items()}
        )
        if len(leading_columns) == len(filter_columns):
            return df
        filter_values = [
            F.lit([partition[name] for name in filter_columns])
            for partition in partitions
        ]
        return df.filter(F.array(*filter_columns).isin(filter_values))

    def _unhidden(self, rows: DataFrame, all_rows: DataFrame) -> DataFrame:
        """Filter out ``rows`` whose key has a newer delivery in ``all_rows``.

        Nothing is superseded if each partition has one delivery. Otherwise, scan only keys and
        sequence numbers and anti-join against the superseded pairs, to avoid shuffling ``rows``.
        """
        deliveries = (
            {file.rpartition("/")[0] for file in all_rows.inputFiles()}
            if self.key
            else ()
        )
        if len(deliveries) == len({folder.rpartition("/")[0] for folder in deliveries}):
            return rows
        versions = all_rows.select(*self.key, _SEQUENCE).distinct()
        latest = all_rows.groupBy(*self.key).agg(F.max(_SEQUENCE).alias("_newest"))
        superseded = join_on_keys(
            versions, latest, self.key, "left_semi", f"{_SEQUENCE} < _newest"
        )
        path = new_checkpoint_path(self.spark, "outdated")
        return LookupJoiner(rows, versions.columns).join_computed(
            superseded, path, "left_anti"
        )
