"""Detect benchmark passages in training text using one FM-index per corpus shard.

Each task splits its documents into shards and indexes the words of one shard at a time. Every
benchmark window (word n-gram) is located by backward search, and overlapping occurrences are merged
into removal spans. Words are matched exactly, and the corpus is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tallyframe.functions.columns import column
from tallyframe.llm.arrays import replace_spans
from tallyframe.llm.batches import (
    SLICE_BYTES,
    expand_ranges,
    group_into_lists,
    map_texts,
)
from tallyframe.llm.columns import text_of, with_fields
from tallyframe.llm.fm_index import NO_SYMBOL, FmIndex
from tallyframe.llm.words import PlainWords
from tallyframe.storage import materialize, new_checkpoint_path

_SPAN = pa.struct(
    {name: pa.int32() for name in ("start", "end", "first_word", "end_word")}
)
_RESULT = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "removal_spans": pa.list_(_SPAN),
    }
)

# Symbols in a shard's index. Zero never occurs in a text, nor the separator in a window.
_ABSENT, _SEPARATOR, _FIRST_WORD = 0, 1, 2


class _WindowIndex:
    """An inverted index from distinct word windows to the benchmark items that contain them."""

    def __init__(self, items: pa.Table, window_size: int):
        words = PlainWords(items["text"].combine_chunks())
        starts = words.bounds[:-1]
        lengths = np.diff(words.bounds)
        window_counts = np.maximum(lengths - window_size + 1, lengths > 0)
        item_indices, window_starts = expand_ranges(starts, starts + window_counts)
        codes = np.full((len(window_starts), window_size), NO_SYMBOL, np.int32)
        for offset in range(window_size):
            in_bounds = offset < lengths[item_indices]
            codes[in_bounds, offset] = words.codes[window_starts[in_bounds] + offset]
        self._vocabulary = words.vocabulary
        self._codes, window_ids = np.unique(codes, axis=0, return_inverse=True)
        self._items = item_indices[np.argsort(window_ids)]
        self._item_bounds = np.r_[0, np.cumsum(np.bincount(window_ids))]
        self.lengths = (self._codes != NO_SYMBOL).sum(axis=1)
        self.item_ids = items["id"].combine_chunks()

    def spelled_in(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and shard symbols of the windows whose words are all in ``vocabulary``."""
        vocab_indices = pc.index_in(self._vocabulary, vocabulary)
        symbols = pc.add(vocab_indices, _FIRST_WORD).fill_null(_ABSENT).to_numpy()
        phrases = np.append(symbols, NO_SYMBOL).astype(np.int32)[self._codes]
        window_ids = np.flatnonzero((phrases != _ABSENT).all(axis=1))
        return window_ids, phrases[window_ids]

    def items_of(self, text_indices: np.ndarray, window_ids: np.ndarray) -> np.ndarray:
        """Map (text, window) pairs to sorted, distinct (text, item) pairs."""
        text_indices, window_ids = np.unique([text_indices, window_ids], axis=1)
        pair_ids, offsets = expand_ranges(
            self._item_bounds[window_ids], self._item_bounds[window_ids + 1]
        )
        return np.unique([text_indices[pair_ids], self._items[offsets]], axis=1)


def _find_occurrences(
    words: PlainWords, windows: _WindowIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window ID and starting word index of every window occurrence in a shard."""
    index = FmIndex(np.insert(words.codes + _FIRST_WORD, words.bounds[1:], _SEPARATOR))
    window_ids, phrases = windows.spelled_in(words.vocabulary)
    phrase_indices, positions = index.find(phrases)
    separators = words.bounds[1:] + np.arange(len(words.bounds) - 1)
    return window_ids[phrase_indices], positions - np.searchsorted(
        separators, positions
    )


def _merge_spans(
    words: PlainWords, starts: np.ndarray, ends: np.ndarray
) -> list[np.ndarray]:
    """Merge overlapping and adjacent word ranges within each text."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (np.diff(words.text_of(starts)) > 0)
    return [starts[is_boundary[:-1]], ends[is_boundary[1:]]]


def _search_shard(
    block: Broadcast,
    texts: pa.Array,
    prev_items: pa.ListArray,
    prev_spans: pa.ListArray,
) -> pa.Array:
    """Match one benchmark block against a shard and merge in the results of previous blocks."""
    windows = block.value
    words = PlainWords(texts)
    num_texts = len(texts)
    window_ids, match_starts = _find_occurrences(words, windows)
    text_indices, item_indices = windows.items_of(
        words.text_of(match_starts), window_ids
    )
    new_items = group_into_lists(
        windows.item_ids.take(item_indices), text_indices, num_texts
    ).to_pylist()
    item_ids = [
        sorted({*old, *new}) for old, new in zip(prev_items.to_pylist(), new_items)
    ]

    text_offsets = np.repeat(words.bounds[:-1], prev_spans.value_lengths())
    flat_prev_spans = prev_spans.flatten()
    starts, ends = _merge_spans(
        words,
        np.r_[match_starts, text_offsets + flat_prev_spans.field("first_word")],
        np.r_[
            match_starts + windows.lengths[window_ids],
            text_offsets + flat_prev_spans.field("end_word"),
        ],
    )
    text_indices = words.text_of(starts)
    fields = [
        *words.code_points(starts, ends),
        *([starts, ends] - words.bounds[text_indices]),
    ]
    spans = pa.StructArray.from_arrays(
        [field.astype(np.int32) for field in fields], type=_SPAN
    )
    columns = [
        np.diff(words.bounds),
        np.bincount(text_indices, ends - starts, num_texts).astype(np.int64),
        pa.array(item_ids, pa.list_(pa.string())),
        group_into_lists(spans, text_indices, num_texts),
    ]
    return pa.StructArray.from_arrays(columns, type=_RESULT)


def _iter_benchmark_blocks(items: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Deduplicate ``items`` and collect them in hash buckets of about ``block_bytes`` each."""
    items = items.distinct()
    total_bytes = items.agg(
        F.sum(F.octet_length("id") + F.octet_length("text"))
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    for block_index in range(num_blocks):
        yield items.where(
            F.pmod(F.xxhash64("id", "text"), num_blocks) == block_index
        ).toArrow()


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    *,
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    window_words: int = 10,
    shard_bytes: int = SLICE_BYTES,
    block_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids`` and ``removal_spans`` to every document.

    A window is ``window_words`` consecutive words of an item, as tokenized by ``PlainWords``, or the
    whole item if it is shorter. A document word is a hit if any window occurrence covers it.
    ``removal_spans`` are the maximal runs of hits, as half-open code point and word ranges.
    ``item_ids`` are the distinct IDs of items with a matching window, sorted as strings.

    The benchmark is broadcast in blocks of about ``block_bytes``, with one corpus scan per block.

    Null and empty texts in either input have no words, and a null item ID becomes an empty string.
    Texts are never truncated. Duplicate documents get identical results, and benchmark items are
    deduplicated. An empty benchmark produces no matches.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    spark = docs.sparkSession
    items = benchmark.select(
        text_of(item_id_column).alias("id"), text_of(item_text_column).alias("text")
    )
    state_columns = ("item_ids", "removal_spans")
    previous = [
        F.array().cast(from_arrow_type(_RESULT.field(name).type))
        for name in state_columns
    ]
    for block_index, block in enumerate(_iter_benchmark_blocks(items, block_bytes)):
        if block_index:
            # Checkpoint between passes so that no task needs more than one block.
            docs = materialize(docs, new_checkpoint_path(spark, "decontamination"))
            previous = [F.col(name) for name in state_columns]
        search = partial(
            _search_shard,
            spark.sparkContext.broadcast(_WindowIndex(block, window_words)),
        )
        matches = map_texts(
            search, _RESULT, text_of(text_column), *previous, slice_bytes=shard_bytes
        )
        docs = with_fields(docs, matches)
    return docs


def remove_passages(
    docs: DataFrame, text_column: str = "text", replacement: str = ""
) -> DataFrame:
    """Replace each removal span in the output of ``find_benchmark_passages`` with ``replacement``."""
    text = F.make_valid_utf8(column(text_column))
    return docs.withColumn(
        text_column, replace_spans(text, F.col("removal_spans"), replacement)
    )
