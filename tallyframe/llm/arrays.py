"""Array expressions that run in near-linear time in the length of each row's array."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BINARY_SEARCH_STEPS = (
    "array(" + ", ".join(str(2**bit) for bit in range(30, -1, -1)) + ")"
)
_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def indexes(count: Column) -> Column:
    """Return the integers from 0 to ``count - 1``, or an empty array if ``count`` is zero."""
    return F.slice(F.sequence(F.lit(0), count), 1, count)


def count_leading(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the ``items`` that match ``predicate`` by binary search. Matches must form a prefix."""
    size = F.size(items)
    depth = F.log2(size + 1).cast("int") + 1

    def advance(count: Column, step: Column) -> Column:
        can_advance = (count + step <= size) & predicate(
            F.element_at(items, count + step)
        )
        return F.when(can_advance, count + step).otherwise(count)

    return F.aggregate(
        F.slice(F.expr(_BINARY_SEARCH_STEPS), -depth, depth), F.lit(0), advance
    )


def running_totals(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an integer array.

    Appending to an array copies it, so the sums are computed in small blocks.
    """

    def prefix_sums(initial: Column, items: Column) -> Column:
        return F.aggregate(
            items,
            F.array(initial),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def split_array(items: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(items), F.lit(_BLOCK_SIZE))
        return F.transform(starts, lambda start: F.slice(items, start + 1, _BLOCK_SIZE))

    def accumulate_blocks(blocks: Column) -> Column:
        sums = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), lambda a, b: a + b)
        )
        return let(
            prefix_sums(F.lit(0), sums),
            lambda offsets: F.transform(
                blocks,
                lambda block, i: F.slice(
                    prefix_sums(offsets[i], block), 2, _BLOCK_SIZE
                ),
            ),
        )

    return F.flatten(let(let(numbers, split_array), accumulate_blocks))


def _split_into_blocks(text: Column) -> Column:
    """Split ``text`` into fixed-size blocks of code points for fast random access."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_SIZE}}}+"), 0)


def _substring_from_blocks(blocks: Column, start: Column, end: Column) -> Column:
    """Return the code points in ``[start, end)``, reading only the blocks that contain them."""
    first, last = ((offset / _BLOCK_SIZE).cast("int") for offset in (start, end))
    block_text = F.array_join(F.slice(blocks, first + 1, last - first + 1), "")
    return F.substring(block_text, start % _BLOCK_SIZE + 1, end - start)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each region of ``text`` covered by ``spans`` with ``replacement``, preserving nulls.

    Spans have a ``start`` and an exclusive ``end`` in code points. Overlapping and adjacent spans
    are merged.
    """

    def extract_gaps(parts: Column) -> Column:
        # With starts and ends sorted independently, a gap runs from the n-th end to the next start.
        starts = parts["begins"]
        ends = parts["stops"]
        last = F.size(parts["stops"]) - 1
        gap_indices = F.filter(
            indexes(last + 1), lambda i: (i == 0) | (i == last) | (starts[i] < ends[i])
        )
        return F.transform(
            gap_indices,
            lambda i: _substring_from_blocks(parts["blocks"], starts[i], ends[i]),
        )

    def apply_replacement(bound_spans: Column) -> Column:
        parts = F.struct(
            _split_into_blocks(text).alias("blocks"),
            F.array_prepend(F.sort_array(bound_spans["end"]), 0).alias("begins"),
            F.array_append(F.sort_array(bound_spans["start"]), F.length(text)).alias(
                "stops"
            ),
        )
        joined = F.array_join(let(parts, extract_gaps), replacement)
        return F.when(F.size(bound_spans) > 0, joined).otherwise(text)

    return let(spans, apply_replacement)
