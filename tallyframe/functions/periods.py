"""Calendar periods specified by pandas-style frequency aliases.

A period is identified by its label, a ``timestamp_ntz``. Fixed widths are labelled by their start.
Weeks, months, quarters and years are labelled by their last day at 00:00 and include all of that
day, unless the alias ends in ``S``. Boundaries never depend on the data, so profiles from
separate runs are aligned.
"""

from __future__ import annotations

import math
import re
from abc import ABC, abstractmethod
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyframe.errors import InvalidOption
from tallyframe.functions.event_time import EPOCH, MICROSECOND, utc_literal

DAY = timedelta(days=1)
WEEKDAYS = ("MON", "TUE", "WED", "THU", "FRI", "SAT", "SUN")
MONTHS = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)

# Fixed-width and month-based units, keyed by canonical alias and ordered longest first.
_WIDTHS = {
    "D": DAY,
    "H": timedelta(hours=1),
    "min": timedelta(minutes=1),
    "S": timedelta(seconds=1),
    "ms": timedelta(milliseconds=1),
    "us": MICROSECOND,
}
_MONTH_SPANS = {"Y": 12, "Q": 3, "M": 1}

# Older and newer spellings of the canonical aliases.
_UNIT_ALIASES = {
    "d": "D",
    "h": "H",
    "T": "min",
    "s": "S",
    "L": "ms",
    "U": "us",
    "w": "W",
    "ME": "M",
    "QE": "Q",
    "YE": "Y",
    "A": "Y",
    "AS": "YS",
    "SME": "SM",
    "C": "B",
}
_FREQUENCY_PATTERN = re.compile(r"([1-9][0-9]{0,5})?([A-Za-z]+)(?:-([A-Z]{3}))?")


class Frequency(ABC):
    """Base class for bucketing timestamps into consecutive periods."""

    @property
    @abstractmethod
    def alias(self) -> str:
        """The canonical name, stored in a profile's ``freq`` column."""

    @abstractmethod
    def key(self, ts: Column) -> Column:
        """Return the grouping key: ``label`` in its cheapest type (a date for whole days)."""

    def label(self, ts: Column) -> Column:
        """Return the label of the period containing a ``timestamp_ntz``."""
        return self.key(ts).cast("timestamp_ntz")

    def nests_in(self, other: Frequency) -> bool:
        """Return whether every period is fully contained in one period of ``other``."""
        return self == other


@dataclass(frozen=True)
class FixedWidth(Frequency):
    """Fixed-width intervals aligned to ``origin`` and extending in both directions."""

    width: timedelta
    origin: datetime = EPOCH

    @property
    def alias(self) -> str:
        unit = next(name for name, width in _WIDTHS.items() if not self.width % width)
        offset = (self.origin - EPOCH) % self.width
        name = _format_frequency(self.width // _WIDTHS[unit], unit)
        return f"{name}@{self.origin.isoformat()}" if offset else name

    def key(self, ts: Column) -> Column:
        if self.alias == "D":
            return ts.cast("date")
        origin = utc_literal(self.origin)
        width = F.lit(self.width)
        truncated = origin + width * F.call_function("div", ts - origin, width)
        return F.when(truncated > ts, truncated - width).otherwise(truncated)

    def nests_in(self, other: Frequency) -> bool:
        outer = other if isinstance(other, FixedWidth) else FixedWidth(DAY)
        return not (
            outer.width % self.width or (outer.origin - self.origin) % self.width
        )


@dataclass(frozen=True)
class Weeks(Frequency):
    """Periods of whole weeks ending on ``last_weekday`` (0 is Monday), anchored in January 1970."""

    count: int = 1
    last_weekday: int = WEEKDAYS.index("SUN")

    @property
    def alias(self) -> str:
        return f"{_format_frequency(self.count, 'W')}-{WEEKDAYS[self.last_weekday]}".removesuffix(
            "-SUN"
        )

    def key(self, ts: Column) -> Column:
        day = ts.cast("date")
        first_period_end = (self.last_weekday - EPOCH.weekday()) % 7
        return F.date_add(
            day, F.pmod(first_period_end - F.unix_date(day), 7 * self.count)
        )

    def nests_in(self, other: Frequency) -> bool:
        return (
            isinstance(other, Weeks)
            and other.last_weekday == self.last_weekday
            and other.count % self.count == 0
        )


@dataclass(frozen=True)
class Months(Frequency):
    """Periods of whole months, anchored to start ``shift`` months after January 1970."""

    count: int = 1
    shift: int = 0
    labelled_by_start: bool = False

    @property
    def alias(self) -> str:
        unit = next(
            name for name, span in _MONTH_SPANS.items() if self.count % span == 0
        )
        name = _format_frequency(self.count // _MONTH_SPANS[unit], unit)
        if self.labelled_by_start:
            return f"{name}S-{MONTHS[self.shift]}" if self.shift else f"{name}S"
        return f"{name}-{MONTHS[self.shift - 1]}" if self.shift else name

    def key(self, ts: Column) -> Column:
        day = ts.cast("date")
        if self.count > 1:
            elapsed = F.pmod(
                (F.year(day) - 1970) * 12 + F.month(day) - 1 - self.shift, self.count
            )
            day = F.add_months(
                day, (0 if self.labelled_by_start else self.count - 1) - elapsed
            )
        return F.trunc(day, "month") if self.labelled_by_start else F.last_day(day)

    def nests_in(self, other: Frequency) -> bool:
        return (
            isinstance(other, Months)
            and other.count % self.count == 0
            and (other.shift - self.shift) % self.count == 0
        )


@dataclass(frozen=True)
class BusinessDays(Frequency):
    """Daily periods for Monday to Friday. Weekends roll back to the preceding Friday."""

    @property
    def alias(self) -> str:
        return "B"

    def key(self, ts: Column) -> Column:
        return _roll_back_to_friday(ts.cast("date"))

    def nests_in(self, other: Frequency) -> bool:
        if isinstance(other, Weeks):
            return WEEKDAYS[other.last_weekday] not in ("FRI", "SAT")
        return self == other


@dataclass(frozen=True)
class BusinessMonths(Frequency):
    """Month periods that end on the last business day, or start on the first if start-labelled."""

    months: Months

    @property
    def alias(self) -> str:
        return re.sub("[MQY]", r"B\g<0>", self.months.alias, count=1)

    def key(self, ts: Column) -> Column:
        day = ts.cast("date")
        if self.months.labelled_by_start:
            return _roll_forward_to_monday(self.months.key(_roll_back_to_friday(day)))
        return _roll_back_to_friday(self.months.key(_roll_forward_to_monday(day)))


@dataclass(frozen=True)
class HalfMonths(Frequency):
    """Semi-monthly periods starting on the 15th and the last day (the 1st if ``from_first``)."""

    from_first: bool = False

    @property
    def alias(self) -> str:
        return "SMS" if self.from_first else "SM"

    def key(self, ts: Column) -> Column:
        day = ts.cast("date")
        month_start = F.trunc(day, "month")
        boundary = (
            month_start
            if self.from_first
            else F.date_sub(F.trunc(F.date_add(day, 1), "month"), 1)
        )
        return F.greatest(
            boundary, F.when(F.day(day) >= 15, F.date_add(month_start, 14))
        )


def frequency(alias: str | Frequency) -> Frequency:
    """Parse a frequency alias such as ``D``, ``15min``, ``W-WED``, ``MS`` or ``Y-JUN``."""
    if isinstance(alias, Frequency):
        return alias
    if match := _FREQUENCY_PATTERN.fullmatch(alias):
        count = int(match[1] or 1)
        unit = _UNIT_ALIASES.get(match[2], match[2])
        anchor = match[3]
        special_freqs = {
            "B": BusinessDays(),
            "SM": HalfMonths(),
            "SMS": HalfMonths(from_first=True),
        }
        if unit in _WIDTHS and not anchor:
            return FixedWidth(count * _WIDTHS[unit])
        if unit in special_freqs and count == 1 and not anchor:
            return special_freqs[unit]
        if unit == "W" and (anchor or "SUN") in WEEKDAYS:
            return Weeks(count, WEEKDAYS.index(anchor or "SUN"))
        if months := _parse_month_frequency(count, unit.removeprefix("B"), anchor):
            return BusinessMonths(months) if unit.startswith("B") else months
    raise InvalidOption("unknown_frequency", f"unknown frequency {alias!r}")


def _parse_month_frequency(count: int, unit: str, anchor: str | None) -> Months | None:
    unit = _UNIT_ALIASES.get(unit, unit)
    span = _MONTH_SPANS.get(unit.removesuffix("S"))
    labelled_by_start = unit.endswith("S")
    if span and not anchor:
        return Months(count * span, 0, labelled_by_start)
    if span and span > 1 and anchor in MONTHS:
        first_month = (MONTHS.index(anchor) + (0 if labelled_by_start else 1)) % 12
        return Months(count * span, first_month % (count * span), labelled_by_start)
    return None


def time_bucket(ts: Column, freq: str | Frequency) -> Column:
    """Return the label of the ``freq`` period containing a UTC ``timestamp_ntz``."""
    return frequency(freq).label(ts)


def common_grain(frequencies: Iterable[Frequency]) -> Frequency:
    """Return a frequency whose periods can be rolled up to each of ``frequencies``."""
    frequencies = list(frequencies)
    for candidate in frequencies:
        if all(candidate.nests_in(other) for other in frequencies):
            return candidate
    fixed = [
        freq if isinstance(freq, FixedWidth) else FixedWidth(DAY)
        for freq in frequencies
    ]
    spans = [
        span // MICROSECOND
        for freq in fixed
        for span in (freq.width, freq.origin - EPOCH)
    ]
    return FixedWidth(math.gcd(*spans) * MICROSECOND)


def day_number(ts: Column) -> Column:
    """Return days since the Unix epoch, for window frames measured in calendar days."""
    return F.unix_date(ts.cast("date"))


def _roll_back_to_friday(day: Column) -> Column:
    return F.date_sub(day, F.greatest(F.weekday(day) - WEEKDAYS.index("FRI"), F.lit(0)))


def _roll_forward_to_monday(day: Column) -> Column:
    return F.when(
        F.weekday(day) > WEEKDAYS.index("FRI"), F.next_day(day, "MON")
    ).otherwise(day)


def _format_frequency(count: int, unit: str) -> str:
    return unit if count == 1 else f"{count}{unit}"
