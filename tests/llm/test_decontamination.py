"""Tests that the FM-index finds the same benchmark passages as a brute-force search."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyframe.llm import queries
from tallyframe.llm.decontamination import remove_passages, find_benchmark_passages
from tallyframe.llm.fm_index import NO_SYMBOL, FmIndex, suffix_array
from tests.helpers import (
    assert_matches_sql,
    get_executed_plan,
    create_df,
    open_tables,
    values_by_key,
)
from tests.llm.odd_rows import (
    documents,
    find_words,
    collect_and_check_passthrough,
    create_docs_df,
)

ITEMS_SCHEMA = "item_id bigint, text string"


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from([1, 2, 2, 3, 70_000, 2**30]), max_size=150),
    st.integers(1, 3),
)
def test_fm_index_finds_every_occurrence(symbols, copies):
    symbols *= copies
    text = [*symbols, 0]
    assert suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )
    phrases = [
        symbols[i : i + 1 + i % 4][:: 1 - i % 2 * 2] for i in range(len(symbols))
    ][:20]
    padded = np.array(
        [(phrase + [NO_SYMBOL] * 3)[:4] for phrase in phrases], int
    ).reshape(-1, 4)
    assert sorted(zip(*FmIndex(np.array(symbols), sample_every=5).find(padded))) == [
        (phrase_id, pos)
        for phrase_id, phrase in enumerate(phrases)
        for pos in range(len(symbols))
        if symbols[pos : pos + len(phrase)] == phrase
    ]


def reference_contamination(text, items, window_words):
    matches = find_words(text)
    words = [match[0] for match in matches]
    hits = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = [match[0] for match in find_words(item_text)]
        size = min(window_words, len(item_words))
        ngrams = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        } - {()}
        for i in range(len(words)):
            if tuple(words[i : i + size]) in ngrams:
                hits.update(range(i, i + size))
                item_ids.add("" if item_id is None else str(item_id))
    starts, ends = (sorted(i for i in hits if i + step not in hits) for step in (-1, 1))
    spans = [
        (matches[a].start(), matches[b].end(), a, b + 1) for a, b in zip(starts, ends)
    ]
    return len(words), len(hits), sorted(item_ids), spans


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 500, "block_bytes": 250}])
def test_spans_match_brute_force_across_shard_and_block_sizes(spark, sizes):
    rng = random.Random(3)

    def make_text(num_words):
        words = rng.choices(["a", "B", "b", "É", "é", "🧭", "7x"], k=num_words)
        return "".join(word + rng.choice([" ", ", ", "\n", "_"]) for word in words)

    items = [(item_id, make_text(rng.randint(3, 8))) for item_id in range(25)]
    items += [
        items[0],
        (0, make_text(5)),
        (None, "ONE"),
        (30, None),
        (31, "..."),
        (32, "over twice"),
    ]
    docs = documents(
        spark, [make_text(n % 60) for n in range(150)], "n_hit", "item_ids"
    )
    result = find_benchmark_passages(
        docs, create_df(spark, items, ITEMS_SCHEMA), window_words=4, **sizes
    )
    for row in collect_and_check_passthrough(result, docs):
        spans = [tuple(span.values()) for span in row["removal_spans"]]
        actual = (row["n_words"], row["n_hit"], row["item_ids"], spans)
        assert actual == reference_contamination(row["text"], items, 4)


def test_removes_passages_at_end_of_long_repetitive_text(spark):
    filler = "the same thing " * 100_000
    question = "Which made-up river runs through the town"
    texts = {
        0: f"{filler}{question.upper()}?",
        1: f"🧭 {question}; {question}. é",
        2: "a",
        3: None,
    }
    benchmark = create_df(spark, [(1, question)], ITEMS_SCHEMA)
    result = find_benchmark_passages(
        create_docs_df(spark, list(texts.items())), benchmark
    )
    assert values_by_key(remove_passages(result), "text", "doc_id") == texts | {
        0: f"{filler}?",
        1: "🧭 . é",
    }


def test_handles_empty_documents_or_benchmark(spark):
    docs = documents(spark, [])
    benchmark = create_df(spark, [(1, "one")], ITEMS_SCHEMA)
    rows = collect_and_check_passthrough(
        find_benchmark_passages(docs, benchmark.limit(0)), docs
    )
    assert {row["n_hit"] for row in rows} == {0}
    assert find_benchmark_passages(docs.limit(0), benchmark).collect() == []
    assert (
        find_benchmark_passages(docs.filter("text IS NULL"), benchmark).first().n_words
        == 0
    )


def test_corpus_report_matches_sql_without_shuffle(spark, corpus):
    report = queries.benchmark_contamination(spark, corpus)
    assert_matches_sql(report, open_tables(corpus), queries.BENCHMARK_CONTAMINATION_SQL)
    assert report.filter(
        "contaminated"
    ).count() and "Exchange" not in get_executed_plan(report)
