"""Deduplicate redelivered rows, even when one hot key makes up a third of the stream."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.columns import column


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate ``stream`` on ``keys``, however far apart the duplicates arrive.

    Spark's stateful deduplication has no map-side step and would send all duplicates of a key to
    one task. To limit skew, duplicates within each Arrow batch are dropped before the shuffle.
    """

    @F.arrow_udf("boolean")
    def is_first_in_batch(*key_arrays: pa.Array) -> pa.Array:
        key_names = [f"key_{i}" for i in range(len(key_arrays))]
        batch = pa.table(
            [*key_arrays, np.arange(len(key_arrays[0]))], [*key_names, "row"]
        )
        first_indices = batch.group_by(key_names, use_threads=False).aggregate(
            [("row", "min")]
        )["row_min"]
        is_first = np.zeros(len(batch), bool)
        is_first[first_indices.to_numpy()] = True
        return pa.array(is_first)

    # The result depends on other rows in the batch, so Spark must not reorder or repeat the call.
    prefiltered_df = stream.filter(
        is_first_in_batch.asNondeterministic()(*map(column, keys))
    )
    return prefiltered_df.dropDuplicates(list(keys))
