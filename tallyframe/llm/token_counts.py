"""Linear-time WordPiece token counting without materializing the tokens (Song et al. 2021).

Greedy WordPiece tokenization repeatedly takes the longest matching piece, so it rescans parts of a
word many times. This module stores the vocabulary as a trie with failure links. When a character
has no edge, the failure link leads to the state for the suffix that greedy matching would leave,
and the number of pieces popped along the way is precomputed. Each character is read once.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tallyframe.llm.batches import map_texts
from tallyframe.llm.columns import text_of, with_fields
from tallyframe.llm.words import WordCache

CONTINUATION = "##"

_COUNTS_TYPE = pa.struct(
    {name: pa.int64() for name in ("n_words", "n_tokens", "n_unknown")}
)
_PUNCTUATION = r"\p{P}\x21-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E"
_WORD = regex.compile(rf"[^\s{_PUNCTUATION}]+|[{_PUNCTUATION}]")
_WORD_START, _INSIDE_WORD = 0, 1


def load_sentencepiece_vocabulary(path: str) -> list[str]:
    """Load the non-special pieces of a SentencePiece model in WordPiece format."""
    model = SentencePieceProcessor(model_file=path)
    special_token_checks = (model.is_control, model.is_unknown, model.is_byte)
    ids = [
        id_
        for id_ in range(len(model))
        if not any(check(id_) for check in special_token_checks)
    ]
    pieces = [piece for piece in model.id_to_piece(ids) if piece.strip("▁")]
    continuations = [piece for piece in pieces if not piece.startswith("▁")]
    # SentencePiece can start a word with any known character by emitting a standalone boundary marker.
    initial = [
        piece.lstrip("▁")
        for piece in pieces
        if piece.startswith("▁") or len(piece) == 1
    ]
    initial = [piece for piece in initial if not piece.startswith(CONTINUATION)]
    return list(
        dict.fromkeys([*initial, *(CONTINUATION + piece for piece in continuations)])
    )


class LongestMatchAutomaton:
    """Counts WordPiece tokens by greedy longest match. Continuation pieces start with ``##``."""

    def __init__(self, vocabulary: Iterable[str]):
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_states = {self._insert(piece) for piece in vocabulary if piece}
        self._failures: list[int | None] = [None] * len(self._edges)
        self._pops = [0] * len(self._edges)
        queue = deque([_WORD_START, _INSIDE_WORD])
        while queue:
            parent = queue.popleft()
            for char, state in self._edges[parent].items():
                link = (
                    (_INSIDE_WORD, 1)
                    if state in terminal_states
                    else self._link(parent, char)
                )
                self._failures[state], self._pops[state] = link
                queue.append(state)

    def _insert(self, piece: str) -> int:
        stripped = piece.removeprefix(CONTINUATION) or piece
        state = _WORD_START if stripped == piece else _INSIDE_WORD
        for char in stripped:
            state = self._edges[state].setdefault(char, len(self._edges))
            if state == len(self._edges):
                self._edges.append({})
        return state

    def _link(self, state: int, char: str) -> tuple[int | None, int]:
        """Follow failure links until ``char`` has an edge; return the next state and pop count."""
        num_popped = 0
        while self._failures[state] is not None:
            num_popped = num_popped + self._pops[state]
            state = self._failures[state]
            if char in self._edges[state]:
                return self._edges[state][char], num_popped
        return None, 0

    def count(self, word: str) -> int | None:
        """Return the number of pieces in ``word``, or None if greedy matching can't tokenize it."""
        state = _WORD_START
        num_pieces = 0
        edges = self._edges
        for char in word:
            next_state = edges[state].get(char)
            if next_state is None:
                next_state, num_popped = self._link(state, char)
                if next_state is None:
                    return None
                num_pieces += num_popped
            state = next_state
        while state is not None and state > _INSIDE_WORD:
            num_pieces = num_pieces + self._pops[state]
            state = self._failures[state]
        return None if state is None else num_pieces


class _TokenCounter:
    """Counts tokens per text. Only the vocabulary is serialized; tasks build the automaton lazily."""

    def __init__(self, vocabulary: Iterable[str]):
        self._vocabulary = list(vocabulary)

    @cached_property
    def _cache(self) -> WordCache:
        automaton = LongestMatchAutomaton(self._vocabulary)
        return WordCache(partial(_count_chunk_tokens, automaton), _COUNTS_TYPE)

    def __call__(self, texts: pa.Array) -> pa.Array:
        counts, offsets = self._cache.lookup(texts)
        totals = [
            np.diff(np.r_[0, np.cumsum(field)][offsets]) for field in counts.flatten()
        ]
        return pa.StructArray.from_arrays(totals, type=_COUNTS_TYPE)


def _count_chunk_tokens(
    automaton: LongestMatchAutomaton, stretches: list[str]
) -> list[tuple]:
    counts = []
    for chunk in stretches:
        piece_counts = [automaton.count(word) for word in _WORD.findall(chunk)]
        num_unknown = piece_counts.count(None)
        counts.append(
            (
                len(piece_counts),
                sum(filter(None, piece_counts)) + num_unknown,
                num_unknown,
            )
        )
    return counts


def count_tokens(
    docs: DataFrame, vocabulary: Iterable[str], text_column: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` columns using a WordPiece ``vocabulary``.

    Text is split on whitespace, and each punctuation mark counts as a word. Matching is
    case-sensitive. A word that greedy matching can't tokenize counts as one unknown token. All
    counts are zero for null and empty texts. Texts and words are never truncated. Rows are
    processed independently without a shuffle, so duplicate rows get identical results.
    """
    return with_fields(
        docs, map_texts(_TokenCounter(vocabulary), _COUNTS_TYPE, text_of(text_column))
    )
