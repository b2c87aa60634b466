"""Bin packing of document pieces into as few training sequences as possible.

The whole corpus is packed globally, so no space is wasted at partition boundaries. Only the length
histogram, which has at most one row per possible length, is collected to the driver for planning.
The plan assigns a slot to the n-th piece of each length, and Spark ranks the pieces and joins them
to it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.columns import column
from tallyframe.llm.bin_plan import BinPattern, plan_bins
from tallyframe.storage import materialize, new_checkpoint_path

_RUN_COLUMNS = (
    "size",
    "first_rank",
    "end_rank",
    "per_bin",
    "first_bin",
    "first_offset",
)


def _build_rank_ranges(plan: Iterable[BinPattern]) -> pa.Table:
    """Build a lookup table of the rank range assigned to each piece size in each bin pattern."""
    rows, next_rank, first_bin = [], Counter(), 0
    for contents, n_bins in plan:
        offset = 0
        for size, per_bin in contents:
            end_rank = next_rank[size] + per_bin * n_bins
            rows.append((size, next_rank[size], end_rank, per_bin, first_bin, offset))
            next_rank[size], offset = end_rank, offset + size * per_bin
        first_bin += n_bins
    columns = np.array(rows, np.int64).reshape(-1, len(_RUN_COLUMNS)).T
    return pa.table(list(columns), _RUN_COLUMNS)


def _rank_within_length(items: DataFrame) -> DataFrame:
    """Add a zero-based rank within each length, salting the window by ``lane`` to avoid skew."""
    counts = items.groupBy("length", "lane").count()
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    offsets = counts.select(
        "length", "lane", (running_total - F.col("count")).alias("before")
    )
    row_num = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy("serial")
    )
    return items.join(offsets, ["length", "lane"]).withColumn(
        "rank", F.col("before") + row_num - 1
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, length_column: str = "length"
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    Provably optimal groups of up to three pieces are assigned first, and the rest are packed by
    best fit. Sequence IDs start at 0. Pieces of equal length are interchangeable and are assigned
    in pseudorandom order. All columns are materialized and shuffled once, so select only the ones
    you need.

    Every row gets its own slot, including duplicates. A piece whose length is null, below 1 or
    above ``capacity`` gets null in both columns. Empty input produces no sequences.
    """
    spark = pieces.sparkSession
    length = column(length_column).cast("long")
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    indexed = pieces.select(
        F.struct("*").alias("piece"),
        F.when(length.between(1, capacity), length).otherwise(0).alias("length"),
        F.monotonically_increasing_id().alias("serial"),
    )
    # Materialize so that the generated row IDs stay stable across task retries.
    materialized = materialize(indexed, new_checkpoint_path(spark, "pieces"))
    salted = materialized.withColumn("lane", F.pmod(F.xxhash64("serial"), n_buckets))
    histogram = dict(salted.filter("length > 0").groupBy("length").count().collect())
    # Safe to broadcast: the plan's size is bounded by the capacity, not by the number of pieces.
    ranges = F.broadcast(
        spark.createDataFrame(_build_rank_ranges(plan_bins(histogram, capacity)))
    )
    join_condition = F.expr("length = size AND rank >= first_rank AND rank < end_rank")
    passthrough_columns = pieces.drop("sequence_id", "offset").columns
    return (
        _rank_within_length(salted)
        .join(ranges, join_condition, "left")
        .select(
            *(F.col("piece")[name].alias(name) for name in passthrough_columns),
            F.expr("first_bin + (rank - first_rank) div per_bin AS sequence_id"),
            F.expr("first_offset + (rank - first_rank) % per_bin * size AS offset"),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its pieces' concatenated ``ids`` and their ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    grouped = (
        packed.filter("sequence_id IS NOT NULL").groupBy("sequence_id").agg(pieces)
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return grouped.select(
        "sequence_id", ids.alias("ids"), F.col("pieces.offset").alias("offsets")
    )
