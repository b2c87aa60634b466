"""Apply Python functions to Arrow batches of text in size-bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tallyframe.session import add_package_to_worker_path

SLICE_BYTES = 2 * 2**20


def map_texts(
    func: Callable[..., pa.Array],
    result_type: pa.DataType,
    text: Column,
    *extra_columns: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices of the non-null ``text`` and ``extra_columns``.

    Texts are never split. Excluding its first text, a slice has less than ``slice_bytes`` of text.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch.flatten()
            end_offsets = np.cumsum(pc.binary_length(arrays[0]).to_numpy())
            boundaries = np.flatnonzero(np.diff(end_offsets // slice_bytes)) + 1
            for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
                yield func(*(array[start:end] for array in arrays))
                # Workers are reused across tasks and would otherwise retain their peak memory.
                pa.default_memory_pool().release_unused()
                pa.system_memory_pool().release_unused()

    add_package_to_worker_path(SparkSession.active())
    # Mark as nondeterministic so the optimizer doesn't rerun the UDF for each filter on its result.
    udf = F.arrow_udf(
        process_batches, from_arrow_type(result_type)
    ).asNondeterministic()
    return udf(
        F.struct(*(col.alias(f"c{i}") for i, col in enumerate((text, *extra_columns))))
    )


def map_each_text(
    func: Callable[[str], object], result_type: pa.DataType, text: Column
) -> Column:
    """Apply the scalar function ``func`` to each text using ``map_texts``."""

    def process_slice(texts: pa.Array) -> pa.Array:
        return pa.array([func(value) for value in texts.to_pylist()], result_type)

    return map_texts(process_slice, result_type, text)


def group_into_lists(
    values: pa.Array, group_ids: np.ndarray, num_groups: int
) -> pa.ListArray:
    """Group ``values`` into ``num_groups`` lists. ``group_ids`` must be in ascending order."""
    offsets = np.searchsorted(group_ids, np.arange(num_groups + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and values."""
    sizes = ends - starts
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return range_ids, np.arange(len(range_ids)) + (ends - np.cumsum(sizes))[range_ids]
