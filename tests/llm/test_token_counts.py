"""Test the automaton's token counts against greedy WordPiece tokenization."""

from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tallyframe.llm.queries import word_piece_counts
from tallyframe.llm.token_counts import (
    LongestMatchAutomaton,
    count_tokens,
    load_sentencepiece_vocabulary,
)
from tallyframe.llm.words import WordCache
from tests.helpers import rows_by_key
from tests.llm.odd_rows import documents, collect_and_check_passthrough


def greedy_count(word, vocabulary):
    count, prefix = 0, ""
    while word:
        sizes = [
            size
            for size in range(1, len(word) + 1)
            if prefix + word[:size] in vocabulary
        ]
        if not sizes:
            return None
        word, count, prefix = word[sizes[-1] :], count + 1, "##"
    return count


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    st.sets(
        st.tuples(st.sampled_from(["", "##"]), st.text("ab", min_size=1, max_size=4))
    ),
    st.lists(st.text("ab", max_size=12), min_size=5),
)
def test_automaton_matches_greedy_tokenization(pieces, words):
    vocabulary = {"".join(piece) for piece in pieces}
    automaton = LongestMatchAutomaton(vocabulary)
    assert [automaton.count(word) for word in words] == [
        greedy_count(w, vocabulary) for w in words
    ]


@pytest.fixture(scope="module")
def vocabulary(tokenizer_folder):
    return load_sentencepiece_vocabulary(str(tokenizer_folder / "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def built_counts(vocabulary):
    """Return a function that counts words, tokens and unknown tokens with a reference tokenizer."""
    ids = {piece: token_id for token_id, piece in enumerate(["[UNK]", *vocabulary])}
    tokenizer = Tokenizer(
        models.WordPiece(ids, unk_token="[UNK]", max_input_chars_per_word=10**6)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()

    def get_counts(text):
        encoded = tokenizer.encode(text or "")
        return len(set(encoded.word_ids)), len(encoded.ids), encoded.ids.count(0)

    return get_counts


def test_edge_case_counts_match_reference_tokenizer(spark, vocabulary, built_counts):
    texts = ["Unbelievably, it's $5+tax… ##ing a𓀀b", "long text " * 50_000, "abc" * 200]
    docs = documents(spark, texts, "n_tokens")
    for row in collect_and_check_passthrough(count_tokens(docs, vocabulary), docs):
        assert (row["n_words"], row["n_tokens"], row["n_unknown"]) == built_counts(
            row["text"]
        )
    assert count_tokens(docs.limit(0), vocabulary).collect() == []


def test_automaton_handles_million_character_word():
    assert (
        LongestMatchAutomaton(["a", "##a", "##" + "a" * 999 + "b"]).count("a" * 10**6)
        == 10**6
    )


def test_cache_eviction_does_not_change_results():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words)
        return [len(word) for word in words]

    cache = WordCache(compute_lengths, pa.int32(), max_bytes=200)
    for batch in range(20):
        words = ["the", *(f"w{batch}x{i}" for i in range(30))]
        values, offsets = cache.lookup(
            pa.array(["skipped", " ".join(words), "the"])[1:]
        )
        assert (values.to_pylist(), offsets.tolist()) == (
            [*map(len, words), 3],
            [0, 31, 32],
        )
    cache.lookup(pa.array(["w19x29"]))
    assert (cache_misses.count("the"), cache_misses.count("w19x29")) == (1, 2)


def test_corpus_counts_match_reference_tokenizer(
    spark, corpus, corpus_texts, built_counts
):
    rows = rows_by_key(word_piece_counts(spark, corpus), "doc_id")
    expected = {doc_id: built_counts(text) for doc_id, text in corpus_texts.items()}
    assert {doc_id: tuple(row[1:]) for doc_id, row in rows.items()} == expected
