"""Resolve parent-child hierarchies so rows can be segmented by depth or by root."""

from __future__ import annotations

import itertools
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.columns import column, require_columns
from tallyframe.operators.joins import LookupJoiner, estimate_size_bytes
from tallyframe.storage import ObservedCounts, materialize, new_checkpoint_path


def with_ancestry(
    df: DataFrame, id_column: str, parent_column: str, label_column: str
) -> DataFrame:
    """Add each row's ``depth`` in the hierarchy and its root's label as ``root_label``.

    Duplicate IDs use the minimum parent and label across their rows. Both output columns are null
    if the parent chain references a missing ID or contains a cycle.
    """
    require_columns(df, [id_column, parent_column, label_column])
    nodes_df = df.groupBy(column(id_column).alias("_node")).agg(
        F.min(column(parent_column)).alias("parent"),
        F.min(column(label_column)).alias("label"),
    )
    resolved_df, size_bytes = _resolve_roots(nodes_df)
    keyed_df = df.withColumn("_node", column(id_column))
    return (
        LookupJoiner(keyed_df, ["_node"])
        .join(resolved_df, size_bytes, "left")
        .drop("_node")
    )


def _resolve_roots(nodes_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the depth and root label of each node that reaches a root, and a size bound in bytes.

    Uses pointer doubling: each iteration points every unresolved node at its ancestor's ancestor,
    so a chain of length d takes about log2(d) iterations, each over fewer nodes than the last. If
    an iteration resolves no nodes, the remaining nodes cannot reach a root. Each iteration is
    checkpointed to shared storage, so losing an executor recomputes at most one iteration.
    """
    checkpoint_dir = new_checkpoint_path(nodes_df.sparkSession, "ancestry")
    is_root = F.col("parent").isNull()
    is_resolved = F.col("ancestor").isNull()
    pointers_df = nodes_df.select(
        "_node",
        F.col("parent").alias("ancestor"),
        F.when(is_root, 0).otherwise(1).alias("depth"),
        F.when(is_root, F.col("label")).alias("root_label"),
    )
    resolved_dfs, resolved_bytes = [], 0
    for iteration in itertools.count():
        metrics = ObservedCounts(
            done=estimate_size_bytes(pointers_df, is_resolved),
            open=estimate_size_bytes(pointers_df, ~is_resolved),
        )
        flagged_df = metrics.watch(pointers_df).withColumn("is_finished", is_resolved)
        checkpoint_df = materialize(
            flagged_df, f"{checkpoint_dir}/{iteration}", partition_by=["is_finished"]
        )
        resolved_dfs.append(checkpoint_df.filter("is_finished").drop("is_finished"))
        resolved_bytes += metrics["done"]
        if not metrics["done"] or not metrics["open"]:
            break
        unresolved_df = checkpoint_df.filter("NOT is_finished").drop(
            "is_finished", "root_label"
        )
        pointers_df = _jump_pointers(
            unresolved_df, resolved_dfs[-1], metrics["done"] + metrics["open"]
        )
    return reduce(DataFrame.union, resolved_dfs).drop("ancestor"), resolved_bytes


def _jump_pointers(
    unresolved_df: DataFrame, newly_resolved_df: DataFrame, size_bytes: int
) -> DataFrame:
    """Point each unresolved node at its ancestor's ancestor; drop nodes with a missing ancestor.

    Ancestors that point at a resolved node are resolved first. This ensures no node points at one
    resolved in an earlier iteration, so the next iteration needs only this iteration's output.
    """

    def to_ancestor_lookup(nodes_df: DataFrame) -> DataFrame:
        return nodes_df.toDF("ancestor", "next", "rest", "root_label")

    joiner = LookupJoiner(unresolved_df, ["ancestor"])
    updated_df = joiner.join(
        to_ancestor_lookup(newly_resolved_df), size_bytes, "left"
    ).selectExpr(
        "_node",
        "IF(rest IS NULL, ancestor, NULL)",
        "depth + nvl(rest, 0)",
        "root_label",
    )
    return joiner.join(
        to_ancestor_lookup(newly_resolved_df.union(updated_df)), size_bytes
    ).selectExpr("_node", "next AS ancestor", "depth + rest AS depth", "root_label")
