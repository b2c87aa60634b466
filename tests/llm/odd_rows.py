"""Small DataFrames of synthetic documents for testing operators on edge cases."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.helpers import create_df, records

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "twice over",
    "twice over",
    "🧭 Éé\x00İ ß 漢字 ,",
]

# Names that collide with the operators' internal columns, and some that need quoting.
PASSTHROUGH_COLUMNS = (
    "_",
    "id",
    "row",
    "count",
    "value",
    "rank",
    "size",
    "lane",
    "_task",
    "a.b",
    "c `d`",
)


def documents(
    spark: SparkSession, texts: Sequence[str | None], *colliding_cols: str
) -> DataFrame:
    """Create documents from ``texts`` and ``EDGE_CASE_TEXTS``, plus duplicate and null-ID rows."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return create_docs_df(
        spark, [*rows, rows[-1], (None, "no id here")], *colliding_cols
    ).coalesce(2)


def create_docs_df(
    spark: SparkSession, rows: Sequence[tuple], *colliding_cols: str
) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with extra string columns holding their own names."""
    extra_cols = (*PASSTHROUGH_COLUMNS, *colliding_cols)
    extra_ddl = "".join(f", `{name.replace('`', '``')}` string" for name in extra_cols)
    return create_df(
        spark,
        [(*row, *extra_cols) for row in rows],
        f"doc_id bigint, text string{extra_ddl}",
    )


def collect_and_check_passthrough(result: DataFrame, docs: DataFrame) -> list[dict]:
    """Collect ``result``, asserting it preserves the IDs and passthrough columns of ``docs``."""
    rows = records(result)
    assert len(set(result.columns)) == len(result.columns)
    assert Counter(row["doc_id"] for row in rows) == Counter(
        row["doc_id"] for row in records(docs)
    )
    assert all(row[name] == name for row in rows for name in PASSTHROUGH_COLUMNS)
    return rows


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def find_words(text: str | None) -> list[re.Match]:
    return list(re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))
