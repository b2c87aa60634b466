"""Merge profiles with equal keys and roll them up to coarser keys, without rereading raw rows.

A merge scans its input once and aggregates in two stages: by key within each input partition, and
then across partitions. A hot key therefore reaches its final task as one row per partition, and no
stage collects more of its means than one partition contains. Merging is commutative and
associative, and the result can be merged again.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.errors import InvalidOption
from tallyframe.functions import sketches
from tallyframe.functions.columns import column, named
from tallyframe.functions.moments import pool_moments
from tallyframe.functions.periods import Frequency, frequency
from tallyframe.operators.joins import join_on_keys
from tallyframe.operators.metadata import merge_metadata
from tallyframe.operators.segments import (
    Segmentation,
    segment_columns,
    segment_key,
    segment_name,
)
from tallyframe.operators.state import (
    COUNTS,
    MEAN_RESIDUAL,
    POOLED_COUNT,
    key_columns,
    moment_weight_column,
)

# Each sketch's merge expression, and the number of values a row's sketch must cover.
_SKETCH_MERGES = {
    "kll": (sketches.merged_quantile_sketch("kll"), "n_finite"),
    "hll": (sketches.merged_cardinality_sketch("hll"), "n - null_count"),
    "frequent": (sketches.merged_frequent_items_sketch("frequent"), "n - null_count"),
}


def merge_statistics(
    profiles: DataFrame, aggregate: Callable[..., DataFrame], over: str = ""
) -> DataFrame:
    """Merge the statistics present in ``profiles`` over groups or windows of bounded size.

    ``aggregate`` applies the given columns to ``profiles``: it is the ``agg`` of a grouping, or a
    ``select`` if ``over`` is a window clause. A merged sketch is null if any input has values but
    no sketch, because an estimate over partial data would be misleading.
    """
    columns = profiles.columns
    agg_exprs = {name: f"sum({name}) {over}" for name in (*COUNTS, POOLED_COUNT, "m2")}
    agg_exprs |= {name: f"min({name}) {over}" for name in ("min_value", "int_min")}
    agg_exprs |= {name: f"max({name}) {over}" for name in ("max_value", "int_max")}
    for name, (merge_expr, value_count) in _SKETCH_MERGES.items():
        is_complete = f"count({name}) {over} > 0 AND every({name} IS NOT NULL OR {value_count} = 0) {over}"
        agg_exprs[name] = f"IF({is_complete}, {merge_expr} {over}, NULL)"
    agg_exprs = {name: agg_exprs[name] for name in columns if name in agg_exprs}
    if "mean" not in columns:
        return aggregate(*named(agg_exprs))

    weight = moment_weight_column(profiles)
    residual = MEAN_RESIDUAL if MEAN_RESIDUAL in columns else "NULL"
    partial_mean = (
        f"struct(double({weight}) AS weight, mean, nvl({residual}, 0D) AS residue)"
    )
    mean_exprs = {
        "_parts": f"collect_list(IF({weight} > 0 AND mean IS NOT NULL, {partial_mean}, NULL)) {over}",
        "_lowest": f"min(IF({weight} > 0, mean, NULL)) {over}",
        "_highest": f"max(IF({weight} > 0, mean, NULL)) {over}",
    }
    pooled = {"mean": F.col("_pooled.mean"), MEAN_RESIDUAL: F.col("_pooled.residue")}
    if "m2" in columns:
        pooled["m2"] = F.col("m2") + F.col("_pooled.between")
    aggregated_df = aggregate(*named(agg_exprs | mean_exprs)).withColumn(
        "_pooled", F.expr(pool_moments(*mean_exprs))
    )
    return aggregated_df.withColumns(pooled).drop("_pooled", *mean_exprs)


def merge_by(
    rows: DataFrame, keys: Sequence[str], **extra_aggs: Callable[[str], Column]
) -> DataFrame:
    """Merge statistics into one row per ``keys``; ``extra_aggs`` aggregates additional columns."""
    extra_exprs = [agg_func(name).alias(name) for name, agg_func in extra_aggs.items()]
    merged = rows.withColumn("_partition", F.spark_partition_id())
    for group_keys in ([*keys, "_partition"], keys):
        merged = merge_statistics(
            merged, partial(merged.groupBy(*map(column, group_keys)).agg, *extra_exprs)
        )
    return merged if MEAN_RESIDUAL in rows.columns else merged.drop(MEAN_RESIDUAL)


def merge(*profiles: DataFrame, summed: Sequence[str] = ()) -> DataFrame:
    """Union the given profile tables and merge them into one row per key.

    ``summed`` names additional count columns to sum rather than treat as part of the key.
    """
    keys = key_columns(profiles[0], without=summed)
    if any(
        set(key_columns(other, without=summed)) != set(keys) for other in profiles[1:]
    ):
        raise InvalidOption(
            "bad_columns", "profiles with different key columns can't be merged"
        )
    union_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), profiles
    )
    merged = merge_by(union_df, keys, **dict.fromkeys(summed, F.sum))
    if "metadata" in union_df.columns:
        merged = join_on_keys(merged, merge_metadata(union_df, keys), keys, "left")
    return merged


def coarsen_periods(
    profiles: DataFrame, targets: Mapping[str | Frequency, Sequence[str | Frequency]]
) -> DataFrame:
    """Relabel rows with coarser periods, ready to ``merge``.

    ``targets`` maps each target frequency to its source frequencies; other rows are dropped.
    Source frequencies cover the same raw rows, so the new key column ``source_freq`` separates them
    to avoid double counting. Periods that don't nest, such as weeks in months, raise
    ``InvalidOption``.
    """
    target_structs = []
    for target_freq, source_freqs in targets.items():
        target, sources = frequency(target_freq), [
            frequency(freq) for freq in source_freqs
        ]
        for source in sources:
            if not source.nests_in(target):
                raise InvalidOption(
                    "not_nested",
                    f"periods of {source.alias} don't nest in {target.alias}",
                )
        is_source = F.col("freq").isin(*(source.alias for source in sources))
        target_structs.append(
            F.struct(
                F.when(is_source, target.alias).alias("_freq"),
                target.label(F.col("period")).alias("_period"),
            )
        )
    return (
        profiles.select("*", F.inline(F.array(*target_structs)))
        .filter(F.col("_freq").isNotNull())
        .withColumn("source_freq", F.col("freq"))
        .withColumns({"freq": F.col("_freq"), "period": F.col("_period")})
        .drop("_freq", "_period")
    )


def coarsen_segments(
    profiles: DataFrame, source: Segmentation, targets: Sequence[Segmentation]
) -> DataFrame:
    """Relabel the rows of the ``source`` segmentation once per target, ready to ``merge``.

    Each target is a subset of the source segment columns; ``None`` means unsegmented.
    """
    source_columns = segment_columns(source)
    target_structs = []
    for target in dict.fromkeys(map(segment_columns, targets)):
        if not set(target) <= set(source_columns):
            raise InvalidOption(
                "not_nested", f"segments {source_columns} don't nest in {target}"
            )
        values = [
            F.col("segment_values")[source_columns.index(name)] for name in target
        ]
        target_structs.append(
            F.struct(
                F.lit(segment_name(target)).alias("_name"),
                segment_key(values).alias("_key"),
            )
        )
    return (
        profiles.filter(F.col("segment_name") == segment_name(source))
        .select("*", F.inline(F.array(*target_structs)))
        .withColumns({"segment_name": F.col("_name"), "segment_values": F.col("_key")})
        .drop("_name", "_key")
    )


def rollup(
    profiles: DataFrame,
    *,
    periods: tuple[str | Frequency, str | Frequency] | None = None,
    segments: tuple[Segmentation, Segmentation] | None = None,
) -> DataFrame:
    """Roll up profiles to a coarser grain. ``periods`` and ``segments`` are (source, target) pairs.

    ``rollup(daily, periods=("D", "Q"), segments=("kind", None))`` returns unsegmented quarterly
    profiles.
    """
    if periods:
        profiles = coarsen_periods(profiles, {periods[1]: [periods[0]]}).drop(
            "source_freq"
        )
    if segments:
        profiles = coarsen_segments(profiles, segments[0], [segments[1]])
    return merge(profiles)
