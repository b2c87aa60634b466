"""Build a globally sorted capture index with an external k-way merge of sorted runs.

Each task that reads archives sorts its captures into a run, and the runs are materialized. They are
then range-partitioned into evenly sized partitions. One task per partition merges its slices of all
runs with a loser tree, so reading the partitions in order gives the fully sorted index. Boundaries
can fall between any two captures, which avoids skew: a URL or host with a third of the captures is
spread over a third of the partitions.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.columns import text_of
from tallyframe.session import add_package_to_worker_path
from tallyframe.storage import ObservedCounts, materialize, temporary_folder

INDEX_ORDER = ("index_part", "index_position")

_SORT_KEY = ("url_key", "captured_at", "page_id")
# monotonically_increasing_id() stores the row offset in these low bits, below the partition ID.
_POSITION_BITS = 33
_URL = r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\d*\.)?([^/?#]*?)(?::80|:443|(:\d+))?"
_URL += r"(?:/([^?#]*?)/?)?(?:\?([^#]*))?(?:#.*)?\z"


def url_key(url: Column) -> Column:
    """Return a canonical URL key that sorts pages from the same domain together.

    The key is lowercased, with host labels reversed and query parameters sorted. The scheme, user
    info, ``www``, default ports, trailing slash and fragment are removed.
    """
    host, port, path, query = (
        F.regexp_extract(F.lower(url), _URL, group) for group in range(1, 5)
    )
    labels = F.array_join(F.reverse(F.split(host, r"\.")), ",")
    parameters = F.nullif(
        F.array_join(F.sort_array(F.split(query, "&")), "&"), F.lit("")
    )
    return F.concat_ws("?", F.concat(labels, port, F.lit(")/"), path), parameters)


def loser_tree_merge(runs: Sequence[Iterable]) -> Iterator:
    """Merge sorted ``runs`` using one comparison per tree level for each item.

    Each internal node stores the loser of its comparison. When the winning run advances, only the
    comparisons on its path to the root are repeated. Ties go to the earlier run.
    """
    iterators = [iter(run) for run in runs]
    num_runs = len(runs)

    def read_next(run: int) -> tuple:
        for item in iterators[run]:
            return False, item, run
        return True, None, run

    losers = [None] * num_runs
    winners = [None] * num_runs + [read_next(run) for run in range(num_runs)]
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    exhausted, item, run = winners[1] if num_runs else (True, None, 0)
    while not exhausted:
        yield item
        winner = read_next(run)
        node = (num_runs + run) // 2
        while node:
            if losers[node] < winner:
                losers[node], winner = winner, losers[node]
            node //= 2
        exhausted, item, run = winner


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the sorted run slices in one range partition. Each slice must arrive contiguously."""
    buffered = list(batches)
    if not buffered:
        return
    table = pa.Table.from_batches(buffered)
    min_int64 = np.iinfo(np.int64).min
    int_keys = (
        table[name].cast(pa.int64()).fill_null(min_int64).to_pylist()
        for name in _SORT_KEY[1:]
    )
    keys = list(zip(table["url_key"].to_pylist(), *int_keys, range(len(table))))
    boundaries = (
        np.flatnonzero(np.diff(table["index_position"].to_numpy() >> _POSITION_BITS))
        + 1
    )
    runs = [keys[start:end] for start, end in pairwise([0, *boundaries, len(keys)])]
    merged = table.take([key[-1] for key in loser_tree_merge(runs)]).drop(
        ["index_position"]
    )
    partition_ids = np.full(len(table), TaskContext.get().partitionId(), np.int32)
    merged = merged.append_column("index_part", [partition_ids])
    yield from merged.append_column(
        "index_position", [np.arange(len(table))]
    ).to_batches(10_000)


def build_capture_index(
    records: DataFrame, path: str, captures_per_range: int = 200_000
) -> DataFrame:
    """Write ``records`` to a new table at ``path``, sorted by ``url_key``, timestamp and page ID.

    ``records`` should have the ``read_warc`` schema without the payloads. The output adds
    ``url_key`` and the two ``INDEX_ORDER`` columns, which define the global sort order. Files follow
    the same order, so a URL's history is contiguous and can be located from file statistics. Each
    task holds at most roughly ``captures_per_range`` captures.

    Null URLs are treated as empty strings, and null timestamps and IDs sort first. Ties and
    duplicate rows are preserved in run order. Empty input produces an empty table.
    """
    spark = records.sparkSession
    keyed = records.drop(*INDEX_ORDER).withColumn("url_key", url_key(text_of("url")))
    # Until the merge, index_position encodes the run ID and the capture's offset within that run.
    sorted_runs = keyed.sortWithinPartitions(*_SORT_KEY)
    sorted_runs = sorted_runs.withColumn(
        "index_position", F.monotonically_increasing_id()
    )
    schema = (
        keyed.schema.toNullable()
        .add("index_part", "integer")
        .add("index_position", "long")
    )
    metrics = ObservedCounts(captures=F.count("*"))
    add_package_to_worker_path(spark)
    with temporary_folder(spark, "runs") as temp_dir:
        runs = materialize(metrics.watch(sorted_runs), f"{temp_dir}/runs")
        min_partitions = math.ceil(metrics["captures"] / captures_per_range)
        num_partitions = max(min_partitions, spark.sparkContext.defaultParallelism)
        partitioned = runs.repartitionByRange(
            num_partitions, *_SORT_KEY, "index_position"
        )
        slices = partitioned.sortWithinPartitions("index_position")
        return materialize(slices.mapInArrow(_merge_range, schema), path)


def get_capture_history(index: DataFrame, url: str) -> DataFrame:
    """Return all captures with the same canonical key as ``url``, in chronological order."""
    key = index.sparkSession.range(1).select(url_key(F.lit(url))).first()[0]
    return index.filter(F.col("url_key") == key).orderBy(*INDEX_ORDER)
