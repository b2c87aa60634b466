"""Format-preserving pseudonymization of PII using a keyed Feistel permutation.

A value that passes format validation is ranked among all valid values of the same format. The rank
is permuted under the key and decoded into the replacement. A pseudonym depends only on the key and
the value, so equal values stay linkable across documents and runs without a lookup table or
shuffle, distinct values never collide, and anyone with the key can restore the originals.
"""

from __future__ import annotations

import hashlib
import ipaddress
import math
import re
import string
from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import date
from functools import partial
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.columns import column
from tallyframe.llm.batches import map_texts
from tallyframe.llm.columns import text_of, with_fields
from tallyframe.llm.dates import DATE_PATTERN, parse_date, format_date

Permute = Callable[[int, int], int]

_SPAN = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
_RESULT = pa.struct(
    {"text": pa.string(), "n_pii": pa.int64(), "pii_spans": pa.list_(_SPAN)}
)

_FEISTEL_STEPS = 10
# Each character is replaced from its own alphabet: digits, or Latin, Greek or Cyrillic letters.
_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "āăąćčďđēėęěğģīįķĺļľłńņňőœŕřśşšţťūůűųźżž",
    "αάβγδεέζηήθιίκλμνξοόπρστυύφχψωώ",
    "абвгґдеёєжзиіїйклмнопрстуфхцчшщъыьэюя",
)
_ALPHABET_OF = {
    form: alphabet
    for alphabet in _ALPHABETS
    for char in alphabet
    for form in (char, char.upper())
}
# Preserve zeros in IPv6 addresses, since equivalent representations omit different zeros.
_HEX_ALPHABET_OF = {
    char: alphabet
    for alphabet in ("123456789", "abcdef")
    for char in alphabet + alphabet.upper()
}
_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Valid area, group and serial values for US Social Security numbers.
_SSN_FIELDS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
# Country codes by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE",
    24: "CZ ES RO SE SK",
    25: "PT",
    27: "FR GR IT",
    28: "HU PL",
}


def feistel(key: bytes, tweak: str, rank: int, size: int, inverse: bool = False) -> int:
    """Map ``rank`` through the permutation of ``range(size)`` defined by ``key`` and ``tweak``.

    The network permutes the smallest square domain that contains the range, and is reapplied until
    the result falls within the range (cycle walking).
    """
    modulus = math.isqrt(size - 1) + 1

    def round_fn(step: int, half: int) -> int:
        message = f"{tweak}:{size}:{step}:{half}".encode()
        return int.from_bytes(hashlib.blake2b(message, key=key).digest())

    while True:
        left, right = divmod(rank, modulus)
        if inverse:
            for step in reversed(range(_FEISTEL_STEPS)):
                left, right = (right - round_fn(step, left)) % modulus, left
        else:
            for step in range(_FEISTEL_STEPS):
                left, right = right, (left + round_fn(step, right)) % modulus
        rank = left * modulus + right
        if rank < size:
            return rank


def _permute_fields(
    values: Sequence, domains: Sequence[Sequence], permute: Permute
) -> list:
    """Permute ``values`` as one mixed-radix number. Raise ValueError for out-of-domain values."""
    rank = 0
    for value, domain in zip(values, domains):
        rank = rank * len(domain) + domain.index(value)
    rank = permute(rank, math.prod(map(len, domains)))
    fields = []
    for domain in reversed(domains):
        rank, index = divmod(rank, len(domain))
        fields.append(domain[index])
    return fields[::-1]


def _permute_characters(
    value: str,
    permute: Permute,
    keep: int = 0,
    alphabet_of: Mapping[str, str] = _ALPHABET_OF,
) -> str:
    """Permute digits and letters within their alphabets, skipping the first ``keep`` of them.

    Case and characters outside the alphabets are preserved.
    """
    indices = [i for i, char in enumerate(value) if char in alphabet_of][keep:]
    old = [value[i].lower() for i in indices]
    result = list(value)
    for i, new in zip(
        indices, _permute_fields(old, [alphabet_of[char] for char in old], permute)
    ):
        result[i] = new.upper() if value[i].isupper() else new
    return "".join(result)


def _luhn_check_digit(payload: str) -> str:
    digits = [int(char) for char in reversed(payload) if char.isdigit()]
    return str(
        -(sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(digits[1::2]))
        % 10
    )


def _permute_card(value: str, permute: Permute) -> str:
    if value[0] not in "23456" or value[-1] != _luhn_check_digit(value[:-1]):
        raise ValueError("not a payment card number")
    payload = _permute_characters(value[:-1], permute, keep=1)
    return payload + _luhn_check_digit(payload)


def _permute_iban(value: str, permute: Permute) -> str:
    def with_check_digits(account: str) -> str:
        number = "".join(
            str(int(char, 36)) for char in account + value[:2] if char != " "
        )
        return f"{value[:2]}{98 - int(number) * 100 % 97:02}{account}"

    if value != with_check_digits(value[4:]):
        raise ValueError("not an IBAN")
    return with_check_digits(_permute_characters(value[4:], permute))


def _permute_ssn(value: str, permute: Permute) -> str:
    fields = [int(field) for field in value.split("-")]
    return "{:03}-{:02}-{:04}".format(*_permute_fields(fields, _SSN_FIELDS, permute))


def _permute_ipv4(value: str, permute: Permute) -> str:
    octets = value.split(".")
    domains = [_OCTETS_BY_WIDTH[len(octet)] for octet in octets]
    return ".".join(
        map(str, _permute_fields([int(octet) for octet in octets], domains, permute))
    )


def _permute_ipv6(value: str, permute: Permute) -> str:
    ipaddress.IPv6Address(value)
    return value[:4] + _permute_characters(
        value[4:], permute, alphabet_of=_HEX_ALPHABET_OF
    )


def _permute_date(value: str, permute: Permute) -> str:
    """Permute a date, cycle walking until the result round-trips in the same format."""
    day, date_format = parse_date(value)
    while True:
        day = date.fromordinal(
            *_permute_fields([day.toordinal()], [_DATE_ORDINALS], permute)
        )
        formatted = format_date(day, date_format.layout)
        if parse_date(formatted) == (day, date_format):
            return formatted


def _permute_phone(value: str, permute: Permute) -> str:
    prefix_len = sum(char.isdigit() for char in value) - 10
    return _permute_characters(value, permute, keep=max(prefix_len, value.count("+")))


def _permute_email(value: str, permute: Permute) -> str:
    local_part, _, domain = value.partition("@")
    if _ALPHABET_OF.keys().isdisjoint(local_part):
        raise ValueError("no character of the mailbox is in a known alphabet")
    return f"{_permute_characters(local_part, permute)}@{domain}"


def _build_iban_pattern() -> str:
    return "|".join(
        rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES.items()
    )


# Each PII kind's regex and the function that validates and replaces it, in order of precedence.
_KINDS = {
    "email": (
        r"(?u:[\w.+-]){1,64}+@[A-Za-z\d-]{1,63}(?:\.[A-Za-z\d-]{1,63}){1,8}",
        _permute_email,
    ),
    "iban": (_build_iban_pattern(), _permute_iban),
    "card": (
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _permute_card,
    ),
    "ssn": (r"\d{3}-\d\d-\d{4}", _permute_ssn),
    "ipv4": (r"\d{1,3}(?:\.\d{1,3}){3}", _permute_ipv4),
    "ipv6": (
        r"(?i:(?=[a-f:]{0,38}\d)(?:[23][\da-f]{3}|f[cd][\da-f]{2}|fe80)(?:::?[\da-f]{1,4}){1,7})",
        _permute_ipv6,
    ),
    "date": (DATE_PATTERN, _permute_date),
    "phone": (
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ -]?\d){7,14}"
        r"|\+\d{1,3} ?\(\d{1,4}\)(?:[ -]?\d){5,11}",
        _permute_phone,
    ),
}
# A match must not be part of a longer word or dotted number, but a time or extension may follow.
_CANDIDATE = re.compile(
    r"(?<![A-Za-z\d])(?!(?<=\d\.)\d)(?:"
    + "|".join(f"(?P<{kind}>{pattern})" for kind, (pattern, _) in _KINDS.items())
    + r")(?:(?![A-Za-z\d]|\.\d)|(?=T\d\d:|x\d))",
    re.ASCII,
)
_PII_PREFILTER = re.compile("[0-9@]")


def _iter_pii_matches(
    convert: Callable[[str, str], str], text: str
) -> Iterator[tuple[str, int, str]]:
    """Yield ``(kind, start, replacement)`` for each valid PII value, from left to right."""
    offset = 0
    while match := _CANDIDATE.search(text, offset):
        try:
            replacement = convert(match.lastgroup, match[0])
        except ValueError:
            # A valid value may start inside a false positive, e.g. a card number after a year.
            offset = match.start() + 1
        else:
            yield match.lastgroup, match.start(), replacement
            offset = match.end()


def _replace_values(
    key: bytes, inverse: bool, text: str, known_spans: list[dict] | None = None
) -> tuple[str | None, int, list]:
    """Return the rewritten text (None if nothing is replaced), the PII count and the spans."""

    def convert(kind: str, value: str) -> str:
        return _KINDS[kind][1](value, partial(feistel, key, kind, inverse=inverse))

    if known_spans is None:
        matches = (
            _iter_pii_matches(convert, text) if _PII_PREFILTER.search(text) else ()
        )
    else:
        span_tuples = map(itemgetter(*_SPAN.names), known_spans)
        matches = (
            (kind, start, convert(kind, text[start:end]))
            for kind, start, end in span_tuples
        )
    parts, spans, end = [], [], 0
    for kind, start, replacement in matches:
        parts += [text[end:start], replacement]
        end = start + len(replacement)
        spans.append((kind, start, end))
    return "".join([*parts, text[end:]]) if spans else None, len(spans), spans


def _replace_in_slice(key: bytes, inverse: bool, *columns: pa.Array) -> pa.Array:
    rows = zip(*(array.to_pylist() for array in columns))
    return pa.array([_replace_values(key, inverse, *row) for row in rows], _RESULT)


def pseudonymize(
    docs: DataFrame,
    key: bytes,
    text_column: str = "text",
    *,
    restore: bool = False,
    spans_column: str | None = None,
) -> DataFrame:
    """Replace PII in the text column with pseudonyms, and add ``n_pii`` and ``pii_spans``.

    Supports payment cards (Luhn check), IBANs (mod 97), US Social Security numbers, IPv4 and IPv6
    addresses, valid dates from 1900 to 2099, phone numbers, and the digits and Latin, Greek and
    Cyrillic letters in email local parts. Pseudonyms are valid values that preserve length and
    punctuation, so spans, in code points, apply to both input and output. Different representations
    of a value share a pseudonym, except for dates in a format that fits only some dates, such as
    ``3/7/1985``, ``25/12/1990`` or ``7 March 1985``. Those are permuted among dates of that format.

    Use ``restore`` with the same key to reverse the replacement. Digits just before a pseudonym can
    combine with part of it to form another valid value, so for an exact round trip, pass the earlier
    ``pii_spans`` column as ``spans_column``. Only those spans are then replaced, and only rows with
    null spans are scanned.

    Values that fail validation are left unchanged. Null and empty texts pass through with no spans.
    Texts are never truncated and rows are scanned independently, so duplicate rows get identical
    results.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    replace_batch = partial(_replace_in_slice, hashlib.sha256(key).digest(), restore)
    extra_columns = [column(spans_column)] if spans_column else []
    pii_result = map_texts(replace_batch, _RESULT, text_of(text_column), *extra_columns)
    return with_fields(
        docs,
        pii_result,
        lambda result: {
            text_column: F.coalesce(result["text"], column(text_column)),
            "n_pii": result["n_pii"],
            "pii_spans": result["pii_spans"],
        },
    )
