"""Tests that sequence packing keeps every token, wastes little space and fixes bins optimally."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyframe.llm.bin_plan import best_fit_decreasing, fix_dominant_bins, plan_bins
from tallyframe.llm.packing import assemble_sequences, pack_pieces
from tallyframe.llm.queries import packed_documents
from tallyframe.llm.tokenizing import split_into_pieces
from tests.helpers import records
from tests.llm.odd_rows import PASSTHROUGH_COLUMNS, documents

CAPACITY = 30


def histogram(sizes):
    return np.bincount(np.array(sizes, int), minlength=CAPACITY + 1)


def expand_bins(plan):
    return [
        [*Counter(dict(contents)).elements()]
        for contents, count in plan
        for _ in range(count)
    ]


@cache
def fewest_bins(sizes, free_space=0):
    """Return the minimum number of bins by trying every item order."""
    bin_counts = []
    for i, size in enumerate(sizes):
        needs_new_bin = size > free_space
        remaining = (CAPACITY if needs_new_bin else free_space) - size
        bin_counts.append(
            needs_new_bin + fewest_bins(sizes[:i] + sizes[i + 1 :], remaining)
        )
    return min(bin_counts, default=0)


def test_dominance_reduction_preserves_optimal_bin_count():
    rng, items_per_bin = random.Random(4), Counter()
    for _ in range(400):
        sizes = sorted(rng.choices(range(rng.randint(1, 9), rng.randint(14, 31)), k=8))
        counts = histogram(sizes)
        fixed = expand_bins(fix_dominant_bins(counts))
        remaining = np.repeat(np.arange(CAPACITY + 1), counts).tolist()
        assert sorted(sum(fixed, remaining)) == sizes and all(
            sum(b) <= CAPACITY for b in fixed
        )
        assert len(fixed) + fewest_bins(tuple(remaining)) == fewest_bins(tuple(sizes))
        items_per_bin.update(map(len, fixed))
    assert items_per_bin.keys() == {1, 2, 3}


@settings(derandomize=True, database=None)
@given(st.lists(st.integers(1, CAPACITY), max_size=80))
def test_histogram_best_fit_matches_per_item_best_fit(sizes):
    loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in loads if load + size <= CAPACITY), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + size)
    assert sorted(
        map(sum, expand_bins(best_fit_decreasing(histogram(sizes))))
    ) == sorted(loads)


def test_plan_stays_small_for_billions_of_items():
    counts = {size: 10**9 // size for size in range(1, 4097)}
    plan = plan_bins(counts, 4096)
    packed_counts = Counter()
    for contents, num_bins in plan:
        assert sum(size * count for size, count in contents) <= 4096
        packed_counts.update({size: count * num_bins for size, count in contents})
    assert packed_counts == counts and len(plan) < 4 * 4096


def assert_gapless(rows, capacity):
    """Assert that sequences are contiguous and within capacity, and return their count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def expected_chunks(path, texts, capacity):
    tokenizer = Tokenizer.from_file(str(path))
    for doc_id, text in texts:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_cases_are_split_packed_and_assembled_losslessly(
    spark, tokenizer_folder, name
):
    texts = ["a " * 62 + "a", "a " * 63 + "a", "long text " * 20_000]
    texts += ["ΟΔΟΣ é ́x it 's<|endoftext|> \x1c\x85 1 2\x0b\x0c'll"]
    docs = documents(spark, texts, "piece", "length", "offset")
    path = tokenizer_folder / name
    packed = pack_pieces(split_into_pieces(docs, str(path), 64, 1), 64)
    rows = records(packed)
    fields = ("doc_id", "piece", "start", "length", "ids")
    expected = expected_chunks(path, docs.select("doc_id", "text").collect(), 64)
    assert Counter(tuple(map(row.get, fields)) for row in rows) == Counter(expected)
    assert all(row[name] == name for row in rows for name in PASSTHROUGH_COLUMNS)
    sequences = {row["sequence_id"]: row for row in records(assemble_sequences(packed))}
    assert sorted(sequences) == list(range(assert_gapless(rows, 64)))
    for row in rows:
        sequence = sequences[row["sequence_id"]]
        assert sequence["ids"][4 * row["offset"] :].startswith(row["ids"])
        assert row["offset"] in sequence["offsets"]


def test_handles_skewed_and_invalid_lengths(spark):
    length = "CASE WHEN id < 3 THEN array(NULL, 0, 101)[id] WHEN id % 3 = 0 THEN 40 ELSE 30 END"
    rows = records(
        pack_pieces(spark.range(30_003).selectExpr("id", f"{length} AS length"), 100)
    )
    assert {row["id"] for row in rows if row["sequence_id"] is None} == {0, 1, 2}
    assert (
        assert_gapless([row for row in rows if row["id"] > 2], 100)
        <= 11 / 9 * 10_000 + 1
    )


def test_empty_input_produces_no_sequences(spark, tokenizer_folder):
    path = str(tokenizer_folder / "word_bpe_49k.json")
    assert (
        pack_pieces(
            split_into_pieces(documents(spark, []).limit(0), path, 8, 1), 8
        ).collect()
        == []
    )


def test_corpus_packing_is_near_optimal(spark, corpus, corpus_texts, tokenizer_folder):
    rows = records(packed_documents(spark, corpus))
    chunks = expected_chunks(
        tokenizer_folder / "word_bpe_49k.json", corpus_texts.items(), 4096
    )
    expected = sorted((*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks)
    assert sorted(tuple(row.values())[:5] for row in rows) == expected
    assert (
        assert_gapless(rows, 4096)
        <= math.ceil(sum(row["length"] for row in rows) / 4096) + 1
    )
