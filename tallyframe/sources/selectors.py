"""Source definitions for a job's input: a table, a SQL query, or one day of a table."""

from __future__ import annotations

import operator
import re
import zoneinfo
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date, datetime, time, timedelta, timezone, tzinfo
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.errors import InvalidOption
from tallyframe.functions.event_time import is_in_time_range, utc_literal
from tallyframe.sources.warehouse import Warehouse, normalize_table_name

_SELECT_ALL = re.compile(
    r"(?ai)select\s+\*\s+from\s+((?:[a-z_]\w*\.){0,2}[a-z_]\w*)\s*;*"
)


@cache
def zone_names() -> frozenset[str]:
    """Return the IANA time zone names, excluding the system's ``localtime`` link."""
    return frozenset(zoneinfo.available_timezones() - {"localtime"})


def utc_today() -> date:
    """Return the current date in UTC."""
    return datetime.now(timezone.utc).date()


@dataclass(frozen=True)
class TableSource:
    """A source that reads an entire table."""

    table: str

    def __post_init__(self) -> None:
        if not self.table:
            raise InvalidOption("bad_table", "a table source needs a table name")

    @property
    def origin(self) -> str:
        """An identifier shared by sources that read the same rows."""
        return normalize_table_name(self.table)

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the table with its declared schema."""
        return warehouse.table(self.table)


@dataclass(frozen=True)
class SqlSource:
    """A source that reads the result of a SQL query."""

    query: str

    def __post_init__(self) -> None:
        if not (self.query or "").strip():
            raise InvalidOption("missing_sql", "a SQL source needs query text")

    @property
    def origin(self) -> str:
        """An identifier shared by sources that read the same rows."""
        return self.query.strip()

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the query result."""
        return warehouse.sql(self.query)


@dataclass(frozen=True)
class DaySource:
    """A source that reads a single day of a table, ``offset`` days from ``today``.

    ``today`` is fixed at construction, so the target day is stable if a run crosses midnight.

    By default the time zone only selects the day: the offset applies to the local date at today's
    UTC midnight, which is a day earlier in zones behind UTC, and day boundaries are UTC midnights.
    With ``local_day``, the offset applies to ``today`` and day boundaries are local midnights, so
    a day can have 23 or 25 hours.
    """

    table: str
    offset: int
    timezone: str = "UTC"
    today: date = field(default_factory=utc_today)
    local_day: bool = False

    def __post_init__(self) -> None:
        if self.offset is None:
            raise InvalidOption(
                "missing_offset", "a day source needs an offset, such as -1"
            )
        if not self.table:
            raise InvalidOption("bad_table", "a day source needs a table name")
        if self.timezone not in zone_names():
            raise InvalidOption("unknown_zone", f"unknown time zone {self.timezone!r}")
        if not 2 < self.today.toordinal() + self.offset < date.max.toordinal() - 1:
            raise InvalidOption(
                "bad_offset", f"offset {self.offset} leaves the calendar"
            )

    @property
    def origin(self) -> str:
        """An identifier shared by day sources that read the same table."""
        return f"days of {normalize_table_name(self.table)}"

    @property
    def day(self) -> date:
        """The target day, which is also the profile's period."""
        base_date = self.today
        if not self.local_day:
            midnight = datetime.combine(self.today, time(), timezone.utc)
            base_date = midnight.astimezone(zoneinfo.ZoneInfo(self.timezone)).date()
        return base_date + timedelta(days=self.offset)

    @property
    def bounds(self) -> tuple[datetime, datetime]:
        """The day's inclusive start and exclusive end, as naive UTC datetimes."""
        zone = zoneinfo.ZoneInfo(self.timezone) if self.local_day else timezone.utc
        return _utc_midnight(self.day, zone), _utc_midnight(
            self.day + timedelta(days=1), zone
        )


Source = TableSource | SqlSource | DaySource


def get_full_scan_table(source: Source) -> str | None:
    """Return the table name if ``source`` is a plain full table scan, otherwise ``None``."""
    if isinstance(source, SqlSource) and (
        match := _SELECT_ALL.fullmatch(source.origin)
    ):
        return match[1]
    return source.table if isinstance(source, TableSource) else None


def read_days(
    warehouse: Warehouse,
    days: Sequence[DaySource],
    date_column: str,
    *,
    unit: str = "ns",
    strict: bool = True,
) -> tuple[DataFrame, Column]:
    """Read ``days`` of one table in a single scan; return the rows and a day timestamp column."""
    df = warehouse.table(days[0].table)
    day_ranges = sorted({(source.day, source.bounds) for source in days})
    predicates = [
        is_in_time_range(df, date_column, *bounds, unit=unit, strict=strict)
        for _, bounds in day_ranges
    ]
    day_labels = [
        F.when(predicate, utc_literal(day))
        for predicate, (day, _) in zip(predicates, day_ranges)
    ]
    return df.filter(reduce(operator.or_, predicates)), F.coalesce(*day_labels)


def _utc_midnight(day: date, zone: tzinfo) -> datetime:
    return (
        datetime.combine(day, time(), zone)
        .astimezone(timezone.utc)
        .replace(tzinfo=None)
    )
