"""Compute profiles from raw rows with one scan and one shuffle of aggregate state only.

Skewed periods and segments are handled by partial aggregation: each task reduces its part of a
group to one bounded state before the shuffle. Profiles are lazy, and Spark prunes unselected state
columns, so dropped sketches are never built.

A frequent-items sketch stores full strings. Spark keeps 128 groups of sketches in a task's memory
and falls back to sorting the remaining rows on disk; with long strings, leave that setting
unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.errors import InvalidOption
from tallyframe.functions import sketches
from tallyframe.functions.columns import (
    TYPE_CLASSES,
    column,
    constant,
    named,
    quoted,
    require_columns,
)
from tallyframe.functions.event_time import event_time
from tallyframe.functions.moments import moment_aggregates
from tallyframe.functions.periods import Frequency, frequency
from tallyframe.operators.cells import Cell, build_cell_layout, unpivot_cells
from tallyframe.operators.segments import (
    Segmentation,
    segment_columns,
    segment_key,
    segment_name,
    segment_value,
)
from tallyframe.operators.state import COUNTS, STATE_TYPES, STATISTIC_TYPES

_RESERVED_KEYS = ("freq", "period", "segment_name", "segment_values", "column_name")

# Aggregate inputs derived from a narrow row. Values are widened before hashing, so that 7 hashes
# the same in smallint and bigint columns, but differently from the string '7'. Here and in the
# metrics, # is a placeholder for the lane index.
_INPUTS = {
    "_has_number#": "IF(_integral# IS NULL AND _fractional# IS NULL, NULL, true)",
    "_has_label#": "IF(_boolean# IS NULL AND _string# IS NULL, NULL, true)",
    "_is_nan#": "IF(isnan(_fractional#), true, NULL)",
    "_is_true#": "IF(_boolean#, true, NULL)",
    "_finite#": "IF(abs(_fractional#) < double('inf'), _fractional#, double(_integral#))",
    "_number_hash#": """
        CASE WHEN _integral# IS NOT NULL THEN xxhash64(_integral#)
             WHEN _fractional# IS NOT NULL THEN coalesce(_decimal_hash#, xxhash64(_fractional#))
        END""",
    "_label_hash#": """
        CASE WHEN _string# IS NOT NULL THEN xxhash64(_string#)
             WHEN _boolean# IS NOT NULL THEN xxhash64(_boolean#)
        END""",
    "_number_text#": "string(_integral#)",
    "_label_text#": "coalesce(_string#, string(_boolean#))",
}

_NUMBER_METRICS = {
    "n": "count(*)",
    "null_count": "count(*) - count(_has_number#)",
    **moment_aggregates("_finite#"),
    "kll": sketches.quantile_sketch("_finite#"),
    "hll": sketches.cardinality_sketch("_number_hash#"),
}
_LABEL_METRICS = {
    "n": "count(*)",
    "null_count": "count(*) - count(_has_label#)",
    "hll": sketches.cardinality_sketch("_label_hash#"),
    "frequent": sketches.frequent_items_sketch("_label_text#"),
}

# Metrics by type class. Metrics a class doesn't define default to 0 for counts and null otherwise.
_METRICS = {
    "integral": {
        **_NUMBER_METRICS,
        "n_integral": "count(_has_number#)",
        "int_min": "min(_integral#)",
        "int_max": "max(_integral#)",
        "frequent": sketches.frequent_items_sketch("_number_text#"),
        "is_constant": "min(_integral#) = max(_integral#)",
    },
    "fractional": {
        **_NUMBER_METRICS,
        "n_fractional": "count(_has_number#)",
        "nan_count": "count(_is_nan#)",
        "inf_count": "count(_has_number#) - count(_is_nan#) - count(_finite#)",
        "is_constant": (
            "min(_fractional#) = max(_fractional#) AND min(_decimal_hash#) <=> max(_decimal_hash#)"
        ),
    },
    "boolean": {
        **_LABEL_METRICS,
        "n_boolean": "count(_has_label#)",
        "true_count": "count(_is_true#)",
        "is_constant": "min(_boolean#) = max(_boolean#)",
    },
    "string": {
        **_LABEL_METRICS,
        "n_string": "count(_has_label#)",
        "is_constant": "min(_string#) = max(_string#)",
    },
    "object": {
        "n": "count(*)",
        "null_count": "count(*) - count(_object#)",
        "n_object": "count(_object#)",
    },
}


def profile_groups(
    rows: DataFrame,
    keys: Mapping[str, Column],
    columns: Sequence[str] | None = None,
    *,
    constancy: bool = False,
) -> DataFrame:
    """Compute the profile state of ``columns`` (default: all), grouped by the named ``keys``.

    Without keys, the whole table is one group. Supports batch and streaming input. ``constancy``
    adds ``is_constant``: whether all values of a numeric, boolean or string column are equal. This
    flag is exact, but not mergeable.
    """
    cells = build_cell_layout(rows, columns)
    metric_types = (
        {**STATISTIC_TYPES, "is_constant": "boolean"} if constancy else STATISTIC_TYPES
    )
    slots = sorted({(cell.type_class, cell.lane) for cell in cells})
    if rows.isStreaming:
        slots = [(name, 0) for name in TYPE_CLASSES]
    agg_exprs, output_exprs = _build_metric_plan(metric_types, slots)
    input_exprs = [
        _render_lane_sql(f"{sql} AS {name}", lane)
        for lane in sorted({lane for _, lane in slots})
        for name, sql in _INPUTS.items()
    ]
    unpivoted_df = unpivot_cells(rows, keys, cells).selectExpr("*", *input_exprs)
    cell_key = position = F.col("_position")
    if rows.isStreaming:
        # Key streaming state by column name, so it stays valid when columns are added or removed.
        names = F.lit([cell.name for cell in cells])
        cell_key = names[position].alias("_name")
        position = F.array_position(names, F.col("_name")) - 1
    return (
        unpivoted_df.groupBy(*map(column, keys), cell_key)
        .agg(*named(agg_exprs))
        .select("*", F.inline(_cells_by_position(cells)[position]))
        .selectExpr(*map(quoted, keys), "column_name", *output_exprs)
    )


def _render_lane_sql(sql: str, lane: int) -> str:
    return sql.replace("#", str(lane))


def _build_metric_plan(
    metric_types: Mapping[str, str], slots: Sequence[tuple[str, int]]
) -> tuple[dict[str, str], list[str]]:
    """Build the aggregates per type class and lane, and the SQL that selects them by ``_slot``.

    Spark computes an aggregate only once, even if several type classes use it.
    """
    agg_exprs, output_exprs = {}, []
    for name, ddl in metric_types.items():
        output_expr = "0L" if name in COUNTS else f"CAST(NULL AS {ddl})"
        for type_class, lane in slots:
            if name in _METRICS[type_class]:
                agg_exprs[f"_{type_class}{lane}_{name}"] = _render_lane_sql(
                    _METRICS[type_class][name], lane
                )
                output_expr = f"IF(_slot = '{type_class}{lane}', _{type_class}{lane}_{name}, {output_expr})"
        output_exprs.append(f"{output_expr} AS {name}")
    return agg_exprs, output_exprs


def _cells_by_position(cells: Sequence[Cell]) -> Column:
    """Return an array literal listing the name and slot of the columns at each position."""
    layout: list[list[dict]] = [
        [] for _ in range(max(cell.position for cell in cells) + 1)
    ]
    for cell in cells:
        slot = f"{cell.type_class}{cell.lane}"
        layout[cell.position].append({"column_name": cell.name, "_slot": slot})
    return constant(layout, "array<array<struct<column_name:string,_slot:string>>>")


def profile(
    rows: DataFrame,
    time: str | Column,
    freq: str | Frequency = "D",
    *,
    segments: Segmentation = None,
    columns: Sequence[str] | None = None,
    by: Sequence[str] = (),
    keep_untimed: bool = False,
) -> DataFrame:
    """Profile each non-empty period and segment, dropping rows with a null event time by default.

    Args:
        time: the date column's name, or an expression from ``event_time``.
        freq: the period frequency, such as ``H``, ``D``, ``W``, ``M``, ``Q``, ``Y`` or ``15min``.
        segments: the columns whose value combinations define the segments. Null is a valid value
            here; jobs apply ``validate_segment_nulls`` first.
        columns: the columns to profile; defaults to all, including the date and segment columns.
        by: additional grouping columns, kept under their own names, such as a dataset ID.
        keep_untimed: also profile rows with a null event time, under a null period.

    Returns:
        The ``by`` columns, ``freq``, ``period``, ``segment_name``, ``segment_values``,
        ``column_name`` and the state columns.
    """
    freq, segments = frequency(freq), segment_columns(segments)
    require_columns(rows, by)
    if conflicts := sorted(set(by) & {*_RESERVED_KEYS, *STATE_TYPES}):
        raise InvalidOption(
            "bad_columns", f"profiles have their own {conflicts}; rename or segment"
        )
    time = event_time(rows, time) if isinstance(time, str) else time
    segment_exprs = {
        f"_segment_{i}": segment_value(rows, name) for i, name in enumerate(segments)
    }
    keys = {
        **{name: column(name) for name in by},
        "period": freq.key(time),
        **segment_exprs,
    }
    state_df = profile_groups(
        rows if keep_untimed else rows.filter(time.isNotNull()), keys, columns
    )
    return state_df.select(
        *by,
        F.lit(freq.alias).alias("freq"),
        F.col("period").cast("timestamp_ntz"),
        F.lit(segment_name(segments)).alias("segment_name"),
        segment_key([F.col(name) for name in segment_exprs]).alias("segment_values"),
        F.expr(f"* EXCEPT ({', '.join(map(quoted, keys))})"),
    )
