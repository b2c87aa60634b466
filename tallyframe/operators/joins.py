"""Null-safe joins that tolerate heavy skew, such as one key with a third of all rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.columns import column, get_columns_by_type_class, quoted
from tallyframe.storage import ObservedCounts, materialize

MAX_BROADCAST_BYTES = 16 * 2**20

# Hot key detection finds every key with more than about 0.1% of the rows.
_TRACKED_KEYS = 6000
_MAX_HOT_KEYS = 1000


def join_on_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    also: str = "true",
) -> DataFrame:
    """Join on null-safe ``keys`` and the extra condition ``also``, keeping the left key columns.

    Supports inner, left, semi and anti joins. Null-safe keys give each side its own shuffle even
    directly after an aggregation, which lets adaptive query execution broadcast a small side or
    split a skewed partition.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    key_conditions = [
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in right_aliases.items()
    ]
    condition = F.expr(" AND ".join([*key_conditions, also]))
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def estimate_size_bytes(table: DataFrame, condition: Column | bool = True) -> Column:
    """Return an aggregate estimating the in-memory size of the rows matching ``condition``.

    Assumes numeric, temporal and string columns.
    """
    size_exprs = [str(8 + 8 * len(table.columns))]
    size_exprs += [
        f"nvl(octet_length({quoted(name)}), 0)"
        for name in get_columns_by_type_class(table, "string")
    ]
    return F.sum(F.when(F.lit(condition), F.expr(" + ".join(size_exprs))))


class LookupJoiner:
    """Joins any number of raw ``rows`` on ``keys`` to lookup tables with few rows per key.

    A lookup table whose measured size is small is broadcast, which avoids shuffling the rows. For a
    larger one, a scan of the join keys detects hot keys, which are then salted: their rows are
    spread over all partitions, and only their lookup rows are replicated.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self.rows = rows
        self.keys = keys

    def join(self, table: DataFrame, table_bytes: int, how: str = "inner") -> DataFrame:
        """Run ``join_on_keys`` on a table of at most ``table_bytes`` (``estimate_size_bytes``)."""
        if table_bytes <= MAX_BROADCAST_BYTES:
            return join_on_keys(self.rows, F.broadcast(table), self.keys, how)
        if not self._hot_fingerprints:
            return join_on_keys(self.rows, table, self.keys, how)
        # Salt hot keys by input partition ID. Unlike a row hash, this spreads duplicate rows, and
        # unlike a random salt, it is deterministic across task retries.
        num_partitions = self._tasks
        is_hot = self._fingerprint.isin(self._hot_fingerprints)
        hash_partition = F.pmod(self._fingerprint, num_partitions).cast("int")
        row_partition = F.when(
            is_hot, F.spark_partition_id() % num_partitions
        ).otherwise(hash_partition)
        lookup_partitions = F.when(
            is_hot, F.sequence(F.lit(0), F.lit(num_partitions - 1))
        ).otherwise(F.array(hash_partition))
        left = self.rows.withColumn("_task", row_partition).repartitionById(
            num_partitions, F.col("_task")
        )
        right = table.withColumn("_for", F.explode(lookup_partitions)).repartitionById(
            num_partitions, F.col("_for")
        )
        return join_on_keys(left, right, self.keys, how, also="_task = _for").drop(
            "_task", "_for"
        )

    def join_computed(
        self, table: DataFrame, path: str, how: str = "inner"
    ) -> DataFrame:
        """Materialize a table of unknown size at ``path`` to measure it, then ``join`` it."""
        metrics = ObservedCounts(bytes=estimate_size_bytes(table))
        materialized_df = materialize(metrics.watch(table), path)
        return self.join(materialized_df, metrics["bytes"], how)

    @cached_property
    def _tasks(self) -> int:
        return int(self.rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    @cached_property
    def _fingerprint(self) -> Column:
        return F.xxhash64(
            *(column(key).cast(self.rows.schema[key].dataType) for key in self.keys)
        )

    @cached_property
    def _hot_fingerprints(self) -> list[int]:
        """Hashes of the keys whose row count exceeds a quarter of an average shuffle partition."""
        top_keys = F.expr(f"approx_top_k(value, {_MAX_HOT_KEYS}, {_TRACKED_KEYS})")
        fingerprints = self.rows.select(self._fingerprint.alias("value"))
        total_rows, key_counts = fingerprints.agg(F.count("*"), top_keys).first()
        return [
            value for value, count in key_counts if count > total_rows / self._tasks / 4
        ]
