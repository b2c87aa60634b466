"""Resolve tables by name and run SQL queries against them."""

from __future__ import annotations

import re
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyframe.errors import InvalidOption
from tallyframe.functions.columns import quoted
from tallyframe.storage import list_directory

_SUFFIX = ".parquet"
# Matches two- or three-part identifiers. String literals, comments and other quoted identifiers
# are matched only so they can be skipped.
_DOTTED_NAME = re.compile(
    r"""
    (?P<clause>\b(?:FROM|JOIN|TABLE)\s+)?
    (?<![\w.])(?P<qualifier>(?:(?:\w+|`[^`]+`)\.){1,2})(?P<last>\w+|`[^`]+`)
    | '(?:[^'\\]|\\.)*' | "(?:[^"\\]|\\.)*" | `[^`]*` | --[^\n]* | /\*.*?\*/
    """,
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)


def normalize_table_name(name: str) -> str:
    """Convert ``catalog:schema.table`` to ``catalog.schema.table``."""
    return name.replace(":", ".", 1)


class Warehouse:
    """Provides access to tables in the session's catalogs, including connector-backed tables."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def table(self, name: str) -> DataFrame:
        """Read the entire table with its declared schema."""
        if not self._has(name):
            raise InvalidOption("unknown_table", f"there is no table {name!r}")
        return self._load(name)

    def sql(self, text: str | None) -> DataFrame:
        """Run a read-only Spark SQL query. Statements with side effects are rejected.

        A fully qualified table name may also be enclosed in a single pair of backticks. Such names
        are bound as CTEs scoped to this query, so no temporary views are left behind.
        """
        body = (text or "").strip().rstrip(";")
        if not body:
            raise InvalidOption("missing_sql", "a SQL source needs query text")
        query = f"SELECT * FROM (\n{body}\n)"
        table_names = sorted(filter(self._has, self._names_to_bind(body)))
        if not table_names:
            return self.spark.sql(query)
        tables = {f"t{i}": self._load(name) for i, name in enumerate(table_names)}
        ctes = [
            f"{quoted(name)} AS (TABLE {{{placeholder}}})"
            for name, placeholder in zip(table_names, tables)
        ]
        escaped_query = query.replace("{", "{{").replace("}", "}}")
        return self.spark.sql(f"WITH {', '.join(ctes)} {escaped_query}", **tables)

    def table_key(self, name: str) -> str | None:
        """Return a key that identifies the table, or ``None`` if the table doesn't exist."""
        return normalize_table_name(name) if self._has(name) else None

    def _has(self, name: str) -> bool:
        try:
            return self.spark.catalog.tableExists(_quote_table_name(name))
        except AnalysisException:
            return False

    def _load(self, name: str) -> DataFrame:
        return self.spark.table(_quote_table_name(name))

    def _names_to_bind(self, query: str) -> set[str]:
        """Return candidate table names in ``query`` that Spark can't resolve on its own."""
        return set(re.findall(r"`([\w:-]+(?:\.[\w-]+)+)`", query))


class FolderWarehouse(Warehouse):
    """A warehouse backed by a directory that stores each table as ``<table>.parquet``.

    The directory listing is cached on first use. Table names are case-insensitive, and catalog and
    schema qualifiers are ignored.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark)
        self.folder = str(folder).rstrip("/")

    def sql(self, text: str | None) -> DataFrame:
        """Run a query like ``Warehouse.sql``, ignoring any catalog and schema qualifiers."""
        # Spark can't register a catalog for a single query, so strip the qualifiers. Only strip
        # those seen after FROM, JOIN or TABLE, because elsewhere a dotted name may be a column.
        table_matches = [
            match
            for match in _DOTTED_NAME.finditer(text or "")
            if self._is_table(match)
        ]
        qualifiers = {
            _normalize_identifier(match["qualifier"])
            for match in table_matches
            if match["clause"]
        }

        def strip_qualifier(match: re.Match) -> str:
            is_table = (
                self._is_table(match)
                and _normalize_identifier(match["qualifier"]) in qualifiers
            )
            return (match["clause"] or "") + match["last"] if is_table else match[0]

        return super().sql(_DOTTED_NAME.sub(strip_qualifier, text or ""))

    def table_key(self, name: str) -> str | None:
        """Return a table key that ignores catalog and schema, or ``None`` if there is no table."""
        return _table_file_name(name) if self._has(name) else None

    def _is_table(self, match: re.Match) -> bool:
        return bool(match["last"]) and self._has(_normalize_identifier(match["last"]))

    def _has(self, name: str) -> bool:
        return _table_file_name(name) in self._file_names

    def _load(self, name: str) -> DataFrame:
        return self.spark.read.parquet(
            f"{self.folder}/{self._file_names[_table_file_name(name)]}"
        )

    def _names_to_bind(self, query: str) -> set[str]:
        return super()._names_to_bind(query.lower()) | set(
            re.findall(r"\w+", query.lower())
        )

    @cached_property
    def _file_names(self) -> dict[str, str]:
        return {name.lower(): name for name in list_directory(self.spark, self.folder)}


def _normalize_identifier(name: str) -> str:
    return name.replace("`", "").lower()


def _quote_table_name(name: str) -> str:
    return ".".join(map(quoted, normalize_table_name(name).split(".")))


def _table_file_name(name: str) -> str:
    return name.rpartition(".")[2].lower() + _SUFFIX
