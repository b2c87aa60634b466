"""SQL for Spark's mergeable sketches of quantiles, distinct counts and frequent items.

All profiles use the same sketch sizes so that any two can be merged:

* KLL quantiles (Karnin, Lang and Liberty 2016): about 1% rank error, exact up to 256 values.
* HyperLogLog (Flajolet et al. 2007): about 0.8% standard error, 16 KB at most.
* Frequent items (Misra and Gries 1982): error within 1.4% of total count, exact up to 128 items.
"""

from __future__ import annotations

from collections.abc import Sequence

from tallyframe.functions.columns import double_array_sql

QUANTILE_K = 256
CARDINALITY_LG_K = 14
MAX_FREQUENT_ITEMS = 128

RANK_PERCENTS = (1, 5, 10, 25, 50, 75, 90, 95, 99)


def quantile_sketch(expr: str) -> str:
    """Aggregate doubles into a quantile sketch."""
    return f"kll_sketch_agg_double({expr}, {QUANTILE_K})"


def merged_quantile_sketch(sketch: str) -> str:
    """Merge quantile sketches."""
    return f"kll_merge_agg_double({sketch}, {QUANTILE_K})"


def quantiles(sketch: str, ranks: Sequence[float]) -> str:
    """Return an array with an observed value for each rank in [0, 1]; null for an empty sketch."""
    values = f"kll_sketch_get_quantile_double({sketch}, {double_array_sql(ranks)})"
    return f"IF(kll_sketch_get_n_double({sketch}) > 0, {values}, NULL)"


def quantile_grid(sketch: str, size: int) -> str:
    """Return ascending quantiles at the midpoint ranks of ``size`` equal-probability bins."""
    return quantiles(sketch, [(i + 0.5) / size for i in range(size)])


def cardinality_sketch(fingerprint: str) -> str:
    """Aggregate 64-bit fingerprints of values into a distinct-count sketch."""
    return f"hll_sketch_agg({fingerprint}, {CARDINALITY_LG_K})"


def merged_cardinality_sketch(sketch: str) -> str:
    """Merge distinct-count sketches."""
    return f"hll_union_agg({sketch})"


def frequent_items_sketch(expr: str) -> str:
    """Aggregate strings into a frequent-items sketch."""
    return f"approx_top_k_accumulate({expr}, {MAX_FREQUENT_ITEMS})"


def merged_frequent_items_sketch(sketch: str) -> str:
    """Merge frequent-items sketches. Spark fails on nulls, so they are coalesced to empty ones."""
    empty_sketch = f"(SELECT {frequent_items_sketch('CAST(NULL AS STRING)')})"
    return f"approx_top_k_combine(coalesce({sketch}, {empty_sketch}), {MAX_FREQUENT_ITEMS})"


def frequent_items(sketch: str) -> str:
    """Return the non-null frequent items as an array of ``(item, count)`` structs."""
    top_k = f"approx_top_k_estimate({sketch}, {MAX_FREQUENT_ITEMS})"
    return (
        f"IF({sketch} IS NULL, NULL, filter({top_k}, entry -> entry.item IS NOT NULL))"
    )


def top_item(sketch: str) -> str:
    """Return the most frequent item, breaking ties lexicographically; null if none is frequent."""
    sort_key = "entry -> struct(-entry.count, entry.item AS item)"
    return f"array_min(transform({frequent_items(sketch)}, {sort_key})).item"
