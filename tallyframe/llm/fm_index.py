"""An FM-index over integer symbols with batched phrase search (Ferragina, Manzini 2000)."""

from __future__ import annotations

import numpy as np

from tallyframe.llm.batches import expand_ranges

NO_SYMBOL = -1


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``text``, which must end with a unique zero sentinel.

    Suffixes are first sorted by as many symbols as fit in one sort key. Remaining ties are resolved
    by prefix doubling.
    """
    size = len(text)
    symbol_bits = max(int(text.max()).bit_length(), 1)
    prefix_len = min(63 // symbol_bits, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_len):
        keys <<= symbol_bits
        keys[: size - offset] |= text[offset:]
    order = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    slots = suffixes = np.arange(size)
    while len(slots):
        sort_indices = np.argsort(keys)
        suffixes = suffixes[sort_indices]
        keys = keys[sort_indices]
        order[slots] = suffixes
        is_group_start = np.r_[True, keys[1:] != keys[:-1], True]
        rank[suffixes] = np.maximum.accumulate(slots * is_group_start[:-1])
        is_tied = ~(is_group_start[:-1] & is_group_start[1:])
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_len]
        prefix_len *= 2
    return order


class _BitVector:
    """A packed bit vector with constant-time rank."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = np.r_[
            0, np.cumsum(np.bitwise_count(self._words), dtype=np.int64)
        ]
        self.zeros = len(bits) - self._before[-1]

    def at(self, indices: np.ndarray) -> np.ndarray:
        return (
            self._words[indices >> 6] >> (indices & 63).astype(np.uint64) & 1
        ).astype(bool)

    def ones_before(self, indices: np.ndarray) -> np.ndarray:
        low_mask = (np.uint64(1) << (indices & 63).astype(np.uint64)) - 1
        return self._before[indices >> 6] + np.bitwise_count(
            self._words[indices >> 6] & low_mask
        )

    def descend(self, indices: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map ``indices`` to the next level, where zeros precede ones, branching on ``bits``."""
        ones = self.ones_before(indices)
        return np.where(bits, self.zeros + ones, indices - ones)


class _WaveletTree:
    """A wavelet tree for rank queries, with each level's nodes concatenated in one bit vector.

    Levels split on the least significant bit first, so the leaves are sorted by symbol. Descending
    the tree therefore gives a symbol's rank plus the number of smaller symbols.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(_BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(
        self, indices: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols, plus the equal symbols before each index.

        ``symbols`` defaults to the symbols stored at ``indices``.
        """
        for level, bit_vector in enumerate(self._levels):
            branch_bits = (
                bit_vector.at(indices) if symbols is None else symbols >> level & 1
            )
            indices = bit_vector.descend(indices, branch_bits)
        return indices


class FmIndex:
    """The Burrows-Wheeler transform of positive ``symbols``, with a sampled suffix array."""

    def __init__(self, symbols: np.ndarray, sample_every: int = 16):
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(text)
        is_sampled = suffixes % sample_every == 0
        self._size = len(text)
        self._transform = _WaveletTree(text[suffixes - 1])
        self._sampled = _BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and start position of every occurrence of each row of ``phrases``.

        All phrase symbols must occur in the text. Right-pad shorter phrases with ``NO_SYMBOL``.
        """
        phrase_ids, low, high = self._backward_search(phrases)
        range_indices, rows = expand_ranges(low, high)
        return phrase_ids[range_indices], self._locate(rows)

    def _backward_search(
        self, phrases: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of the matching phrases and the suffix array range of each."""
        active_ids = np.arange(len(phrases))
        ranges = np.repeat([[0], [self._size]], len(active_ids), axis=1)
        for position in reversed(range(phrases.shape[1])):
            symbols = phrases[active_ids, position]
            narrowed = self._transform.sorted_rank(ranges, symbols)
            ranges = np.where(symbols == NO_SYMBOL, ranges, narrowed)
            has_match = ranges[0] < ranges[1]
            active_ids = active_ids[has_match]
            ranges = ranges[:, has_match]
        return active_ids, *ranges

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by LF-mapping back to a sampled row."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._sampled.at(rows)
            samples = self._samples[self._sampled.ones_before(rows[is_sampled])]
            positions[pending[is_sampled]] = samples + steps
            pending = pending[~is_sampled]
            rows = self._transform.sorted_rank(rows[~is_sampled])
            steps += 1
        return positions
