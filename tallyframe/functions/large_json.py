"""Fallback parser for JSON objects that exceed the size limits of Spark's parser.

Spark limits nesting depth and the lengths of keys, strings and numbers. The fallback has no limits
but is slow, so it only runs on rejected lines that are long enough to exceed one of those limits.
"""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tallyframe.session import add_package_to_worker_path

_MIN_PARSER_LIMIT = 1000
_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|([\[{])|([\]}])')
_FIELDS = pa.map_(pa.string(), pa.struct({"string": pa.string(), "other": pa.string()}))


def _reject_duplicate_keys(pairs: list[tuple]) -> dict:
    if len(fields := dict(pairs)) < len(pairs):
        raise ValueError("a key is repeated")
    return fields


def _reject_constant(word: str) -> None:
    raise ValueError(f"{word} is not JSON")


_decode = json.JSONDecoder(
    object_pairs_hook=_reject_duplicate_keys,
    parse_constant=_reject_constant,
    parse_int=lambda digits: int(digits) if len(digits) <= 20 else float(digits),
).decode


def _parse_top_level(line: str) -> dict:
    """Parse the top-level object. Nested arrays and objects are validated, then set to ``[]``."""
    stack, pos = [[]], 0
    for token in _STRING_OR_BRACKET.finditer(line):
        if token[1]:
            stack[-1].append(line[pos : token.start()])
            stack.append([])
            pos = token.start()
        elif token[2] and len(stack) > 2:
            _decode("".join([*stack.pop(), line[pos : token.end()]]))
            stack[-1].append("[]")
            pos = token.end()
    if len(stack) != 2 or not line.lstrip().startswith("{"):
        raise ValueError("not exactly one object")
    return _decode("".join([*stack[0], *stack[1], line[pos:]]))


def _fields(line: str) -> list | None:
    try:
        return [
            (_sanitize_utf8(key), _serialize_value(value))
            for key, value in _parse_top_level(line).items()
        ]
    except ValueError:
        return None


def _serialize_value(value: object) -> dict[str, str]:
    if isinstance(value, str):
        return {"string": _sanitize_utf8(value)}
    return {"other": json.dumps(value).replace("Infinity", "1e999")}


def _sanitize_utf8(text: str) -> str:
    return text.encode(errors="replace").decode()


def _parse_lines(lines: pa.Array) -> pa.Array:
    return pa.array([line and _fields(line) for line in lines.to_pylist()], _FIELDS)


def reparse_rejected_json(line: Column, is_rejected: Column) -> Column:
    """Return a rejected line's fields if it is a single object with unique keys, otherwise null.

    String values go in the ``string`` field; all other values are serialized as JSON in ``other``.
    """
    add_package_to_worker_path(SparkSession.active())
    candidate_line = F.when(
        (F.octet_length(line) > _MIN_PARSER_LIMIT) & is_rejected, line
    )
    return F.arrow_udf(_parse_lines, from_arrow_type(_FIELDS))(candidate_line)
