"""Split batches of texts into words, and process each distinct word only once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A plain word is a run of ASCII letters, ASCII digits and non-ASCII characters.
PLAIN_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Translation table for UTF-8 bytes that lowercases A-Z and replaces word separators with spaces.
NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()

_WORDS_PER_CALL = 10_000


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes of a string or binary array and the offsets of its values."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. The inverse of ``to_byte_buffers``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


class PlainWords:
    """The dictionary-encoded plain words of a batch of texts, with A-Z lowercased.

    Words are indexed across the batch: text ``i`` spans ``bounds[i]`` to ``bounds[i + 1]``
    (exclusive). ``codes`` holds each word's index in ``vocabulary``.
    """

    def __init__(self, texts: pa.Array):
        data, self._text_starts = to_byte_buffers(
            pc.binary_join_element_wise(texts, "", " ")
        )
        self._folded = np.frombuffer(
            data.tobytes().translate(NORMALIZATION_TABLE), np.uint8
        )
        in_word = self._folded != ord(" ")
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self._starts = boundaries[0::2]
        self._ends = boundaries[1::2]
        offsets = np.r_[0, np.cumsum(self._ends - self._starts)]
        encoded = from_byte_buffers(
            self._folded.compress(in_word), offsets
        ).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.bounds = np.searchsorted(self._starts, self._text_starts)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word in ``word_indices``."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def code_points(
        self, start_word: np.ndarray, end_word: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert half-open word ranges to start and end code point offsets within their texts."""
        byte_offsets = [
            self._text_starts[self.text_of(start_word)],
            self._starts[start_word],
            self._ends[end_word - 1],
        ]
        continuation_offsets = np.flatnonzero(self._folded & 0xC0 == 0x80)
        text_start, start, stop = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        return start - text_start, stop - text_start


class WordCache:
    """Memoizes an expensive function over chunks of text delimited by ASCII whitespace.

    Only the first ``max_bytes`` of entries are cached, since chunks first seen later tend to be
    rare. ``compute`` must accept the empty chunk produced by leading or trailing whitespace.
    """

    def __init__(
        self,
        compute: Callable[[list[str]], list],
        value_type: pa.DataType,
        max_bytes: int = 48 * 2**20,
    ):
        self._compute, self._room = compute, max_bytes
        self._known = pa.schema(
            {"word": pa.string(), "value": value_type}
        ).empty_table()

    def lookup(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the values for all chunks of ``texts`` in order, and each text's offset into them."""
        chunks = pc.ascii_split_whitespace(texts)
        encoded = chunks.values.dictionary_encode()
        indices = pc.index_in(self._known["word"], encoded.dictionary)
        cached_values = self._known["value"].filter(indices.is_valid())
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(encoded.dictionary)), hits)
        value_arrays = [cached_values.combine_chunks()]
        for start in range(0, len(misses), _WORDS_PER_CALL):
            words = encoded.dictionary.take(misses[start : start + _WORDS_PER_CALL])
            value_arrays.append(
                pa.array(self._compute(words.to_pylist()), cached_values.type)
            )
            if self._room > 0:
                new_entries = pa.table(
                    [words, value_arrays[-1]], schema=self._known.schema
                )
                self._known = pa.concat_tables([self._known, new_entries])
                self._room -= new_entries.nbytes
        value_indices = pa.array(np.argsort(np.r_[hits, misses]), pa.int32())
        return (
            pa.concat_arrays(value_arrays).take(value_indices.take(encoded.indices)),
            chunks.offsets.to_numpy(),
        )
