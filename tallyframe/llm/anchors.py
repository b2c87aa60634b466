"""Hamming-distance similarity join on 64-bit fingerprints using anchor points (Afrati et al. 2014).

The anchors are the codewords of a covering code. Each fingerprint is indexed under an anchor within
the covering radius, and probes anchors within that radius plus the distance threshold. By the
triangle inequality, each neighbour's assigned anchor is within this probe radius, so joining probes
(``visitor``) to indexed fingerprints (``resident``) on the anchor finds every pair.

The codes are Hamming codes with one free bit and a covering radius of 1. The short code covers the
low 32 bits and has about 172 anchors in the probe radius for a threshold of 2. If more than 64
fingerprints would share a short-code anchor, as in a large cluster of near duplicates, they are
indexed under the full 64-bit code instead and probe under both. That code assigns at most 64
fingerprints to an anchor, so a probe costs at most 64 comparisons and the work is linear
regardless of skew.

Probes that can't find a new pair are pruned, leaving about 9 of the 172 for most fingerprints.
A neighbour whose anchor is exactly at the short code's probe radius differs only in the low bits,
so only fingerprints that share their high bits with another probe that far. When two neighbours
are indexed under the same code, only the one with the lower assigned anchor (``home``) probes.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.joins import LookupJoiner

MAX_DISTANCE = 3

_COVERING_RADIUS = 1
_SHORT, _LONG = 32, 64
_MAX_RESIDENTS = 64


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def _covered_bits(length: Column) -> Column:
    """Mask the fingerprint to the bits covered by the code of the given ``length``."""
    return F.col("fingerprint").bitwiseAND(
        F.when(length == _SHORT, 2**_SHORT - 1).otherwise(-1)
    )


def _syndrome(word: Column) -> Column:
    """Return the XOR of the positions of all set bits, which is zero for codewords."""
    parity_masks = [
        sum(1 << pos for pos in range(64) if pos >> bit & 1) for bit in range(6)
    ]
    parities = [
        F.bit_count(word.bitwiseAND(_to_signed_int64(mask))) % 2
        for mask in parity_masks
    ]
    return sum(F.shiftleft(parity, bit) for bit, parity in enumerate(parities))


def _nearest_anchor(length: Column) -> Column:
    """Return the nearest anchor by flipping the bit indexed by the syndrome, if it is nonzero."""
    word = _covered_bits(length)
    pos = _syndrome(word)
    return word.bitwiseXOR(F.call_function("shiftleft", (pos > 0).cast("long"), pos))


def build_anchor_flip_masks(length: int, radius: int) -> list[np.ndarray]:
    """Return, for each syndrome, all XOR masks of at most ``radius`` bits that yield a codeword."""
    masks_by_syndrome = [[] for _ in range(length)]
    for num_flips in range(radius + 1):
        for positions in combinations(range(length), num_flips):
            masks_by_syndrome[reduce(xor, positions, 0)].append(
                sum(1 << pos for pos in positions)
            )
    return [np.array(masks, np.uint64).view(np.int64) for masks in masks_by_syndrome]


def _visits(assigned_df: DataFrame, max_distance: int) -> DataFrame:
    """Generate ``(visitor, anchor)`` probes that can find a new pair, for each applicable code."""
    probe_radius = _COVERING_RADIUS + max_distance
    rows = [
        {"code": length, "syndrome": syndrome, "flips": masks}
        for length in (_SHORT, _LONG)
        for syndrome, masks in enumerate(build_anchor_flip_masks(length, probe_radius))
    ]
    # Small enough to broadcast: 96 rows, 6 MB in total at the maximum distance.
    masks_df = F.broadcast(
        assigned_df.sparkSession.createDataFrame(pa.Table.from_pylist(rows))
    )
    code = F.col("code")
    codes = F.array_distinct(F.array(F.lit(_SHORT), F.col("length")))
    keyed_df = assigned_df.withColumn("code", F.explode(codes))
    keyed_df = keyed_df.withColumns(
        {"syndrome": _syndrome(_covered_bits(code)), "home": _nearest_anchor(code)}
    )
    probes_df = keyed_df.join(masks_df, ["code", "syndrome"]).withColumn(
        "flip", F.explode("flips")
    )
    anchor = _covered_bits(code).bitwiseXOR(F.col("flip"))
    can_match = (
        (F.bit_count("flip") < probe_radius)
        | F.col("shares_high_bits")
        | (code == _LONG)
    )
    is_probe_side = (anchor >= F.col("home")) | (code != F.col("length"))
    return probes_df.filter(can_match & is_probe_side).select(
        F.col("fingerprint").alias("visitor"), anchor.alias("anchor")
    )


def find_hamming_pairs(
    fingerprints_df: DataFrame, max_distance: int, folder: str
) -> DataFrame:
    """Find pairs among distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    Each pair is returned as ``(resident, visitor)`` in at least one order. Intermediate tables are
    written under ``folder``, which must be a new directory.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must be from 0 to {MAX_DISTANCE} bits")
    anchored_df = fingerprints_df.select(
        "fingerprint", _nearest_anchor(F.lit(_SHORT)).alias("home")
    )
    anchored_df = anchored_df.withColumn(
        "high_bits", F.shiftrightunsigned("fingerprint", _SHORT)
    )
    hot_anchors_df = (
        anchored_df.groupBy("home").count().filter(F.col("count") > _MAX_RESIDENTS)
    )
    with_counts_df = LookupJoiner(anchored_df, ["home"]).join_computed(
        hot_anchors_df, f"{folder}/crowded", "left"
    )
    length = F.when(F.col("count").isNull(), _SHORT).otherwise(_LONG)
    assigned_df = with_counts_df.select(
        "fingerprint", "high_bits", length.alias("length")
    )
    index_df = assigned_df.select(
        _nearest_anchor(F.col("length")).alias("anchor"),
        F.col("fingerprint").alias("resident"),
    )
    shared_prefixes_df = (
        anchored_df.groupBy("high_bits").count().filter(F.col("count") > 1)
    )
    flagged_df = LookupJoiner(assigned_df, ["high_bits"]).join_computed(
        shared_prefixes_df, f"{folder}/shared", "left"
    )
    probe_input_df = flagged_df.selectExpr(
        "fingerprint", "length", "count IS NOT NULL AS shares_high_bits"
    )
    # Each small row explodes into many probes, so input size underestimates the parallelism needed.
    num_partitions = int(
        fingerprints_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    probes_df = _visits(
        probe_input_df.repartition(num_partitions, "fingerprint"), max_distance
    )
    candidates_df = probes_df.join(index_df.hint("shuffle_hash"), "anchor")
    distance = F.bit_count(F.col("resident").bitwiseXOR(F.col("visitor")))
    return candidates_df.filter(distance.between(1, max_distance)).select(
        "resident", "visitor"
    )
