"""Connected components for arbitrarily large graphs, using iterative contraction.

Each task processes bounded chunks of edges and maps every node to a local root. A node with multiple
roots creates edges between those roots, which form the smaller graph for the next iteration. Every
iteration is checkpointed to shared storage, so losing an executor recomputes at most one iteration.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.joins import LookupJoiner
from tallyframe.session import add_package_to_worker_path
from tallyframe.storage import ObservedCounts, materialize

# The multiplier is odd, so it permutes 64-bit integers without collisions. Roots are chosen in hash
# order because a chain of ascending node IDs would otherwise shrink by only one node per iteration.
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D


def _find_local_components(edges: pa.Table) -> pa.RecordBatch:
    """Return each node in ``edges`` with its local component root and that root's priority."""
    endpoints = np.concatenate([col.to_numpy() for col in edges.columns])
    priorities, first_indices, inverse = np.unique(
        endpoints * _HASH_MULTIPLIER, True, True
    )
    nodes = endpoints[first_indices]
    pairs = inverse.reshape(2, -1)
    roots = np.arange(len(first_indices))
    while pairs.size:
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        pairs = roots[pairs]
        pairs = pairs[:, pairs[0] != pairs[1]]
    return pa.record_batch(
        [nodes, nodes[roots], priorities[roots]], ["node", "root", "priority"]
    )


def _contract_edges(
    share: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffered = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        buffered = pa.concat_tables([buffered, table]) if buffered else table
        while len(buffered) > share:
            yield _find_local_components(buffered[:share])
            buffered = buffered[share:]
    if buffered:
        yield _find_local_components(buffered)


def connected_components(
    edges: DataFrame, folder: str, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Label each ``node`` in ``edges`` with a representative node ID as its ``component``.

    ``edges`` must have two non-null long columns. Edges are undirected and may contain duplicates.
    The result is backed by tables written under ``folder``, which must be a new directory.
    """
    add_package_to_worker_path(edges.sparkSession)
    contract = partial(_contract_edges, edges_per_task)
    steps = []
    while True:
        metrics = ObservedCounts(links=F.count("*"))
        edges = materialize(metrics.watch(edges), f"{folder}/links-{len(steps)}")
        if not metrics["links"]:
            break
        partitioned = edges.coalesce(math.ceil(metrics["links"] / edges_per_task))
        local_roots = partitioned.mapInArrow(
            contract, "node long, root long, priority long"
        )
        # A node has one row per chunk it appears in, regardless of its degree.
        roots_by_node = local_roots.groupBy("node").agg(
            F.min_by("root", "priority").alias("component"),
            F.collect_set("root").alias("roots"),
        )
        step = materialize(roots_by_node, f"{folder}/step-{len(steps)}")
        steps.append(step.select("node", "component"))
        roots = step.select(F.explode("roots").alias("root"), "component")
        edges = roots.filter("root != component").distinct()

    labels = steps.pop() if steps else edges.toDF("node", "component")
    while steps:
        joiner = LookupJoiner(steps.pop(), ["component"])
        lookup = labels.toDF("component", "later")
        joined = joiner.join_computed(lookup, f"{folder}/labels-{len(steps)}", "left")
        labels = joined.select(
            "node", F.coalesce("later", "component").alias("component")
        )
    return labels
