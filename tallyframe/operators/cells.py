"""Unpivot a table of any width into a few lanes, so that one small aggregation profiles any schema.

Aggregating the wide table directly takes a dozen aggregates per column. Beyond a few dozen columns,
the generated code is too large for the JVM to compile and runs ten times slower. Each source row is
therefore unpivoted into several narrow rows, each holding one label (boolean or string), one other
value, and up to four numbers (one per lane). The aggregation then has a bounded size for any width,
each group has at most one string sketch, and Spark can prune unselected metrics. The narrow rows
are pipelined from the scan into the partial aggregation of the same task, and are never shuffled.

Streaming state must stay valid when columns are added or removed. For streams, each column
therefore gets its own position, and unused slots are written so that Spark can't optimize them
away.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DataType, DecimalType

from tallyframe.errors import InvalidOption
from tallyframe.functions.columns import (
    TYPE_CLASSES,
    quoted,
    require_columns,
    type_class,
)

_MAX_NUMBER_LANES = 4

# Type classes in the same family share lanes.
_FAMILIES = {
    "integral": "number",
    "fractional": "number",
    "boolean": "label",
    "string": "label",
    "object": "object",
}

# The slots of a narrow row: each slot's data type and the SQL template that populates it.
_SLOTS = {
    "integral": ("bigint", "CAST({0} AS BIGINT)"),
    "fractional": ("double", "CAST({0} AS DOUBLE)"),
    "decimal_hash": ("bigint", "IF({0} IS NULL, NULL, xxhash64({0}))"),
    "boolean": ("boolean", "{0}"),
    "string": ("string", "CAST({0} AS STRING)"),
    "object": ("boolean", "IF({0} IS NULL, NULL, true)"),
}

# Above this precision, distinct decimals can cast to the same double.
_DOUBLE_DIGITS = 15


class Cell(NamedTuple):
    """A column to profile, with its source index (``ordinal``) and position in its ``lane``."""

    name: str
    ordinal: int
    lane: int
    position: int
    type_class: str
    is_wide_decimal: bool

    def fills(self, slot: str) -> bool:
        """Return whether this column populates ``slot``."""
        return (
            self.is_wide_decimal if slot == "decimal_hash" else self.type_class == slot
        )


def build_cell_layout(df: DataFrame, names: Sequence[str] | None) -> list[Cell]:
    """Assign each named column (default: all) a lane and a position, contiguous within a slot."""
    require_columns(df, names or ())
    fields = [
        entry
        for entry in enumerate(df.schema)
        if names is None or entry[1].name in names
    ]
    if not fields or len({field.name for _, field in fields}) < len(fields):
        raise InvalidOption(
            "bad_columns", "profiling needs columns with distinct names"
        )
    unassigned = [
        Cell(
            field.name,
            ordinal,
            0,
            0,
            type_class(field.dataType),
            _is_high_precision_decimal(field.dataType),
        )
        for ordinal, field in fields
    ]
    unassigned.sort(
        key=lambda cell: (TYPE_CLASSES.index(cell.type_class), cell.is_wide_decimal)
    )
    if df.isStreaming:
        return [
            cell._replace(position=position) for position, cell in enumerate(unassigned)
        ]
    sizes = Counter(_FAMILIES[cell.type_class] for cell in unassigned)
    num_positions = max(
        math.ceil(sizes["number"] / _MAX_NUMBER_LANES), sizes["label"], sizes["object"]
    )
    cells, assigned_counts = [], Counter()
    for cell in unassigned:
        lane, position = divmod(
            assigned_counts[_FAMILIES[cell.type_class]], num_positions
        )
        cells.append(cell._replace(lane=lane, position=position))
        assigned_counts[_FAMILIES[cell.type_class]] += 1
    return cells


def unpivot_cells(
    df: DataFrame, keys: Mapping[str, Column], cells: Sequence[Cell]
) -> DataFrame:
    """Return one row per source row and ``_position``, with the ``keys`` and each lane's slots.

    A value is stored in the slot for its type class and lane, such as ``_string0``; a null
    populates no slot. ``_object`` only flags that a value is present.
    """
    ordinal_df = df.select("*", *keys.values()).toDF(
        *(f"_c{ordinal}" for ordinal in range(len(df.columns))), *keys
    )
    array_exprs, slot_exprs = [], []
    for lane, slot in product(range(max(cell.lane for cell in cells) + 1), _SLOTS):
        name, (slot_type, template) = f"_{slot}{lane}", _SLOTS[slot]
        if slot_cells := [
            cell for cell in cells if cell.lane == lane and cell.fills(slot)
        ]:
            values = ", ".join(
                template.format(f"_c{cell.ordinal}") for cell in slot_cells
            )
            array_exprs.append(f"array({values}) AS {name}_values")
            slot_exprs.append(
                f"get({name}_values, _position - {slot_cells[0].position}) AS {name}"
            )
        elif df.isStreaming:
            slot_exprs.append(
                f"get(array(CAST(NULL AS {slot_type})), _position) AS {name}"
            )
        else:
            slot_exprs.append(f"CAST(NULL AS {slot_type}) AS {name}")
    last_position = max(cell.position for cell in cells)
    return (
        ordinal_df.selectExpr(*map(quoted, keys), *array_exprs)
        .selectExpr("*", f"explode(sequence(0, {last_position})) AS _position")
        .selectExpr(*map(quoted, keys), "_position", *slot_exprs)
    )


def _is_high_precision_decimal(data_type: DataType) -> bool:
    return isinstance(data_type, DecimalType) and data_type.precision > _DOUBLE_DIGITS
