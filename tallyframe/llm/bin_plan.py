"""Bin packing on a histogram of sizes: dominance reduction, then best fit decreasing.

Items of equal size are interchangeable, as are bins with the same contents. Running time and plan
size therefore scale only with the capacity, whether there are thousands of items or billions.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class BinPattern(NamedTuple):
    """A bin's ``contents`` as (size, item count) pairs, and the number of identical ``bins``."""

    contents: tuple[tuple[int, int], ...]
    bins: int


def _find_dominant_sizes(counts: np.ndarray, free_space: int) -> list[int] | None:
    """Return a dominant set of sizes from ``counts`` that fits ``free_space``, or None if unproven.

    Set A dominates set B if B can be partitioned into groups that are each no larger than a distinct
    item of A. An optimal packing that uses B can then be converted to one that uses A by swapping.
    """
    sizes = np.flatnonzero(counts[: free_space + 1])
    if not len(sizes):
        return []
    largest = int(sizes[-1])
    if largest == free_space:
        return [largest]
    items = np.repeat(sizes, np.minimum(counts[sizes], 3))
    if len(items) > 2 and items[:3].sum() <= free_space:
        return None
    # At most two items fit. Pair each item with the largest preceding item that fits with it.
    partners = (
        np.minimum(
            np.searchsorted(items, free_space - items, "right"), np.arange(len(items))
        )
        - 1
    )
    totals = np.where(partners >= 0, items + items[partners], 0)
    if totals.max() <= largest:
        return [largest]
    if partners[-1] < 0:
        return None
    partner_size = int(items[partners[-1]])
    is_dominated = (totals <= largest) | (items[partners] <= partner_size)
    return [largest, partner_size] if is_dominated.all() else None


def fix_dominant_bins(counts: np.ndarray) -> list[BinPattern]:
    """Extract bins that belong to an optimal packing (Martello, Toth 1990).

    ``counts[size]`` is the number of items of each size up to the capacity, and is updated in place.
    Removing other items preserves dominance, so each pattern is repeated until its items run out.
    """
    capacity = len(counts) - 1
    patterns = []
    prev_count = None
    while prev_count != len(patterns):
        prev_count = len(patterns)
        for size in np.flatnonzero(counts)[::-1].tolist():
            while counts[size]:
                counts[size] -= 1
                dominant_sizes = _find_dominant_sizes(counts, capacity - size)
                counts[size] += 1
                if dominant_sizes is None:
                    break
                sizes, quantities = np.unique(
                    [size, *dominant_sizes], return_counts=True
                )
                num_bins = int((counts[sizes] // quantities).min())
                counts[sizes] -= num_bins * quantities
                patterns.append(
                    BinPattern(
                        tuple(zip(sizes.tolist(), quantities.tolist()))[::-1], num_bins
                    )
                )
    return patterns


def best_fit_decreasing(counts: np.ndarray) -> list[BinPattern]:
    """Pack items in descending size order, placing each in the fullest bin it fits in."""
    open_bins = [(len(counts) - 1, BinPattern((), int(counts.sum())))]
    for size in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[size])
        while remaining:
            free_space, (contents, num_bins) = open_bins.pop(
                bisect_left(open_bins, (size,))
            )
            # The selected bin remains the best fit until it has no space for another item.
            per_bin = min(free_space // size, remaining)
            num_used = min(num_bins, remaining // per_bin)
            insort(
                open_bins,
                (
                    free_space - per_bin * size,
                    BinPattern((*contents, (size, per_bin)), num_used),
                ),
            )
            if num_used < num_bins:
                insort(
                    open_bins, (free_space, BinPattern(contents, num_bins - num_used))
                )
            remaining -= num_used * per_bin
    return [pattern for _, pattern in open_bins if pattern.contents]


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Build a packing plan from a histogram of item sizes between 1 and ``capacity``."""
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    return fix_dominant_bins(counts) + best_fit_decreasing(counts)
