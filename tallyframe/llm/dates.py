"""Parse dates found in text and render other dates in the same format."""

from __future__ import annotations

import re
from contextlib import suppress
from datetime import date
from typing import NamedTuple

# English month names, independent of the system locale.
_MONTHS = (
    *("January", "February", "March", "April", "May", "June"),
    *("July", "August", "September", "October", "November", "December"),
)
_MONTH_NUMBERS = {
    name[:size]: i + 1 for i, name in enumerate(_MONTHS) for size in (None, 3)
}

# Common date layouts. Ambiguous dates are parsed with the first layout that matches.
_LAYOUTS = (
    "{year}-{month:02}-{day:02}",
    "{year}/{month:02}/{day:02}",
    "{day:02}.{month:02}.{year}",
    "{month:02}/{day:02}/{year}",
    "{day:02}/{month:02}/{year}",
    "{month}/{day}/{year}",
    "{day}/{month}/{year}",
    "{month_name} {day}, {year}",
    "{month_name:.3} {day}, {year}",
    "{day:02} {month_name:.3} {year}",
    "{day} {month_name} {year}",
    "{day} {month_name:.3} {year}",
)
_FIELDS = {layout: re.findall("year|month|day", layout) for layout in _LAYOUTS}

_MONTH = f"(?:{'|'.join(_MONTH_NUMBERS)})"
DATE_PATTERN = (
    r"\d{4}[-/]\d\d[-/]\d\d|\d\d\.\d\d\.\d{4}|\d\d?/\d\d?/\d{4}"
    rf"|{_MONTH} \d\d?, \d{{4}}|\d\d? {_MONTH} \d{{4}}"
)


class DateFormat(NamedTuple):
    """A date string's layout and the character width of each of its three fields."""

    layout: str
    widths: tuple[int, ...]


def format_date(value: date, layout: str) -> str:
    """Format ``value`` using a ``DateFormat`` layout."""
    month_name = _MONTHS[value.month - 1]
    return layout.format(
        year=value.year, month=value.month, month_name=month_name, day=value.day
    )


def parse_date(text: str) -> tuple[date, DateFormat]:
    """Parse a ``DATE_PATTERN`` match into a date and its format. Raise ValueError if invalid."""
    parts = re.findall(r"\w+", text)
    numbers = [_MONTH_NUMBERS.get(part) or int(part) for part in parts]
    for layout, fields in _FIELDS.items():
        with suppress(ValueError):
            parsed = date(**dict(zip(fields, numbers)))
            if format_date(parsed, layout) == text:
                return parsed, DateFormat(layout, tuple(map(len, parts)))
    raise ValueError("not a date")
