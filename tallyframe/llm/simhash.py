"""Near-duplicate detection with SimHash (Charikar 2002).

Documents are first deduplicated by fingerprint, so a group of exact duplicates costs no more than a
single document. Similar fingerprints are paired using anchor points, and each connected component
forms one group. Only ids and fingerprints are shuffled to find the groups.
"""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyframe.functions.columns import column
from tallyframe.llm.anchors import find_hamming_pairs
from tallyframe.llm.batches import map_each_text
from tallyframe.llm.columns import text_of
from tallyframe.llm.components import connected_components
from tallyframe.operators.joins import LookupJoiner, estimate_size_bytes
from tallyframe.storage import ObservedCounts, materialize, new_checkpoint_path

_SEED = 42
_MAX_HASHES_PER_CHUNK = 2**16 - 1


def _fingerprint(shingle_words: int, text: str) -> int:
    words = text.encode().lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _MAX_HASHES_PER_CHUNK):
        bits = np.unpackbits(
            hashes[start : start + _MAX_HASHES_PER_CHUNK].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def simhash(text_column: str = "text", shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash fingerprint of the text as a long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Text is split on
    ASCII whitespace with A-Z lowercased, and every occurrence of a shingle counts. A text shorter
    than ``shingle_words`` is a single shingle. Null or blank text has fingerprint zero.
    """
    return map_each_text(
        partial(_fingerprint, shingle_words), pa.int64(), text_of(text_column)
    )


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int, checkpoint_dir: str
) -> DataFrame:
    """Map each fingerprint to its group's representative row, omitting single-document groups."""
    sort_key = F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_hash")
    grouped = fingerprints.groupBy("fingerprint").agg(
        F.min(sort_key).alias("own"), F.count("*").alias("n")
    )
    distinct = materialize(grouped, f"{checkpoint_dir}/distinct")
    components = connected_components(
        find_hamming_pairs(distinct, max_distance, checkpoint_dir), checkpoint_dir
    )
    members = distinct.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    duplicates = materialize(
        members.filter("component IS NOT NULL OR n > 1").select(
            "fingerprint",
            "own",
            F.coalesce("component", "fingerprint").alias("component"),
        ),
        f"{checkpoint_dir}/members",
    )
    representatives = duplicates.groupBy("component").agg(
        F.min("own")["id"].alias("first_id"),
        F.min("own")["text_hash"].alias("first_hash"),
    )
    joined = LookupJoiner(duplicates, ["component"]).join_computed(
        representatives, f"{checkpoint_dir}/firsts"
    )
    return joined.select("fingerprint", "first_id", "first_hash")


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Assign each document to a group of near duplicates.

    Returns one row per document with ``id``, ``text_hash``, ``fingerprint``, ``component_id`` and
    ``is_first``. Fingerprints within a Hamming distance of ``max_distance`` are connected.
    ``component_id`` is the smallest id in the connected component, and ``is_first`` flags the
    document with that id, with ties broken by text hash. Null ids sort last, so ``component_id`` is
    null only if all ids in the group are null.

    Null and blank texts have fingerprint zero and are matched like any other. Texts are never
    truncated. Duplicate rows produce identical output rows, empty input produces empty output, and
    other columns are ignored.
    """
    checkpoint_dir = new_checkpoint_path(docs.sparkSession, "simhash")
    hashed = docs.select(
        column(id_column).alias("id"),
        F.xxhash64(column(text_column)).alias("text_hash"),
        simhash(text_column, shingle_words).alias("fingerprint"),
    )
    fingerprints = materialize(hashed, f"{checkpoint_dir}/fingerprints")
    representatives = _find_group_representatives(
        fingerprints, max_distance, checkpoint_dir
    )
    joined = LookupJoiner(fingerprints, ["fingerprint"]).join_computed(
        representatives, f"{checkpoint_dir}/groups", "left"
    )
    return joined.selectExpr(
        *fingerprints.columns,
        "if(first_hash IS NULL, id, first_id) AS component_id",
        "first_hash IS NULL OR (id <=> first_id AND text_hash = first_hash) AS is_first",
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options: int,
) -> DataFrame:
    """Keep only the first row, unchanged, of each group found by ``near_duplicate_groups``.

    If several rows share that id and text, an arbitrary one is kept. ``docs`` is scanned more than
    once.
    """
    join_keys = ["id", "text_hash"]
    groups = near_duplicate_groups(docs, id_column, text_column, **options)
    duplicates = (
        groups.groupBy(*join_keys, "is_first")
        .count()
        .filter("NOT is_first OR count > 1")
    )
    metrics = ObservedCounts(
        bytes=estimate_size_bytes(duplicates), repeated=F.count_if("is_first")
    )
    duplicates = materialize(
        metrics.watch(duplicates), new_checkpoint_path(docs.sparkSession, "duplicates")
    )
    keyed = docs.select(
        F.struct("*"), column(id_column), F.xxhash64(column(text_column))
    )
    flagged = LookupJoiner(keyed.toDF("row", *join_keys), join_keys).join(
        duplicates, metrics["bytes"], "left"
    )
    deduplicated = flagged.filter("is_first IS NULL")
    if metrics["repeated"]:
        deduplicated = deduplicated.unionByName(
            flagged.filter("is_first").dropDuplicates(join_keys)
        )
    return deduplicated.select("row.*")
