"""Tests for format-preserving, consistent and reversible pseudonymization. All PII here is fake."""

from __future__ import annotations

import ipaddress
import re
from datetime import date, datetime, timedelta

import pytest

from tallyframe.llm.pseudonyms import feistel, pseudonymize
from tallyframe.llm.queries import SAMPLE_KEY, pseudonymized_documents
from tests.helpers import rows_by_key, values_by_key
from tests.llm.odd_rows import (
    EDGE_CASE_TEXTS,
    documents,
    collect_and_check_passthrough,
    create_docs_df,
)

KEY = b"made up for the test"


def passes_luhn(number):
    digits = [int(char) for char in re.sub(r"\D", "", number)][::-1]
    return (
        sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)) % 10
        == 0
    )


def passes_mod_97(iban):
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


IS_VALID = {
    "card": passes_luhn,
    "iban": passes_mod_97,
    "ssn": re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}").fullmatch,
    "ipv4": ipaddress.IPv4Address,
    "ipv6": ipaddress.IPv6Address,
    "date": date.fromisoformat,
    "phone": lambda number: number.startswith(("+1 ", "+44 ", "(")),
    "email": lambda address: address.endswith("@mail.example.com"),
}
VALID_PII_VALUES = [
    ("card", "4111111111111111"),
    ("card", "5500-0000-0000-0004"),
    ("card", "3782 822463 10005"),
    ("iban", "GB82 WEST 1234 5698 7654 32"),
    ("iban", "DE89370400440532013000"),
    ("ssn", "078-05-1120"),
    ("ipv4", "203.0.113.25"),
    ("ipv6", "2001:db8:85a3::8A2E:370:7334"),
    ("date", "2020-02-29"),
    ("phone", "+44 (0)20 7946 0958"),
    ("phone", "+1 (212) 555-0100"),
    ("phone", "+44 20 7946 0958"),
    ("email", "Renée.Doe7@mail.example.com"),
    ("email", "Иван.Ёлкин@mail.example.com"),
    ("email", "Ελένη@mail.example.com"),
]
INVALID_PII_VALUES = [
    *("4111111111111112", "1111111111111117", "DE00370400440532013000", "666-05-1120"),
    *(
        "256.1.1.1",
        "01.2.3.4",
        "1.2.3.4.5",
        "2021-02-29",
        "1850-01-01",
        "ab4111111111111111",
    ),
    *("13/13/2020", "2020-01/31", "February 30, 2001", "2020:12:30", "feed::add"),
]


def pseudonyms(spark, texts, key=KEY):
    masked_texts = values_by_key(
        pseudonymize(create_docs_df(spark, list(enumerate(texts))), key),
        "text",
        "doc_id",
    )
    return [masked_texts[doc_id] for doc_id in range(len(texts))]


def shape(text):
    return ["9" if c.isdigit() else c.isupper() if c.isalpha() else c for c in text]


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_feistel_is_invertible_permutation(size):
    permuted = [feistel(KEY, "test", rank, size) for rank in range(size)]
    assert sorted(permuted) == list(range(size))
    assert [feistel(KEY, "test", value, size, inverse=True) for value in permuted] == [
        *range(size)
    ]


def test_pseudonyms_are_valid_and_preserve_format(spark):
    texts = [f"🧭 ({value}), so" for _, value in VALID_PII_VALUES]
    rows = rows_by_key(
        pseudonymize(create_docs_df(spark, list(enumerate(texts))), KEY), "doc_id"
    )
    for doc_id, (kind, value) in enumerate(VALID_PII_VALUES):
        row, end = rows[doc_id], 3 + len(value)
        pseudonym = row.text[3:end]
        assert [tuple(span) for span in row.pii_spans] == [(kind, 3, end)]
        assert row.text == f"🧭 ({pseudonym}), so" and pseudonym != value
        assert shape(pseudonym) == shape(value) and IS_VALID[kind](pseudonym)


def test_invalid_values_are_unchanged(spark):
    assert pseudonyms(spark, INVALID_PII_VALUES) == INVALID_PII_VALUES


def test_detects_value_starting_inside_rejected_candidate(spark):
    card = "4111 1111 1111 1111"
    years = [
        year for year in range(2000, 2030) if not passes_luhn(f"{year} {card[:14]}")
    ]
    texts = dict(enumerate([card, *(f"{year} {card}" for year in years)]))
    masked = pseudonymize(create_docs_df(spark, list(texts.items())), KEY)
    (pseudonym,) = {
        text[-len(card) :] for text in values_by_key(masked, "text", "doc_id").values()
    }
    assert pseudonym != card and any(
        passes_luhn(f"{year} {pseudonym[:14]}") for year in years
    )
    restored = pseudonymize(masked, KEY, restore=True, spans_column="pii_spans")
    assert values_by_key(restored, "text", "doc_id") == texts


def test_pseudonyms_are_consistent_across_formats_for_same_key(spark):
    texts = [
        "4111111111111111",
        "4111 1111 1111 1111",
        "+12125550100",
        "(212) 555-0100",
    ]
    texts += [
        "Ann@example.com",
        "aNN@example.com",
        "1999-12-31T23:59",
        "12/31/1999",
        "31.12.1999",
    ]
    card, spaced, phone, local, email, mixed_case, iso, us_date, dotted = pseudonyms(
        spark, texts
    )
    assert card == spaced.replace(" ", "") and phone[2:] == re.sub(r"\D", "", local)
    assert email.lower() == mixed_case.lower() != "ann@example.com"
    dates_with_formats = zip(
        (iso, us_date, dotted), ("%Y-%m-%dT23:59", "%m/%d/%Y", "%d.%m.%Y")
    )
    assert len({datetime.strptime(*pair) for pair in dates_with_formats}) == 1
    assert pseudonyms(spark, texts[:1], b"another key") != [card]


def test_ipv6_and_phone_pseudonyms_are_consistent_in_expanded_formats(spark):
    texts = ["2001:db8::8a2e:370:7334", "2001:0DB8:0000:0000:0000:8A2E:0370:7334"]
    texts += [
        "212-555-0100",
        "212-555-0100x12",
        "+44 20 7946 0958",
        "+44 (0)20 7946 0958",
    ]
    short, full, phone, with_extension, uk_phone, with_trunk_prefix = pseudonyms(
        spark, texts
    )
    assert (
        ipaddress.IPv6Address(short) == ipaddress.IPv6Address(full)
        and short != texts[0]
    )
    assert (
        with_extension == f"{phone}x12"
        and with_trunk_prefix.replace("(0)", "") == uk_phone
    )


def test_date_pseudonyms_preserve_format_without_collisions(spark):
    formats = ["{0:%Y/%m/%d}", "{0:%m/%d/%Y}", "{0:%d/%m/%Y}", "{0:%d %b %Y}"]
    formats += ["{0.month}/{0.day}/{0.year}", "{0.day}/{0.month}/{0.year}"]
    formats += ["{0:%B} {0.day}, {0.year}", "{0:%b} {0.day}, {0.year}"]
    formats += ["{0.day} {0:%B %Y}", "{0.day} {0:%b %Y}"]
    days = [date(2020, 1, 1) + timedelta(offset) for offset in range(366)]
    texts = dict(
        enumerate(sorted({fmt.format(day) for fmt in formats for day in days}))
    )
    masked = pseudonymize(create_docs_df(spark, list(texts.items())), KEY)
    masked_texts = values_by_key(masked, "text", "doc_id")
    assert (
        len(set(masked_texts.values())) == len(texts)
        and masked.filter("n_pii != 1").isEmpty()
    )
    assert all(
        shape(masked_texts[doc_id]) == shape(text) for doc_id, text in texts.items()
    )
    assert sum(masked_texts[doc_id] == text for doc_id, text in texts.items()) < 5
    assert (
        values_by_key(pseudonymize(masked, KEY, restore=True), "text", "doc_id")
        == texts
    )


def test_round_trips_edge_cases_and_long_texts(spark):
    long_text = "filler words " * 200_000 + "078-05-1120"
    docs = documents(
        spark, [long_text, " ".join(value for _, value in VALID_PII_VALUES)], "n_pii"
    )
    masked = pseudonymize(docs.withColumn("original", docs.text), KEY)
    for row in collect_and_check_passthrough(masked, docs):
        assert row["n_pii"] == {0: 1, 1: len(VALID_PII_VALUES)}.get(row["doc_id"], 0)
        assert (row["text"] == row["original"]) == (
            row["original"] in [*EDGE_CASE_TEXTS, "no id here"]
        )
    restored = collect_and_check_passthrough(
        pseudonymize(masked, KEY, restore=True), docs
    )
    assert all(row["text"] == row["original"] for row in restored)
    assert pseudonymize(docs.limit(0), KEY).collect() == []
    with pytest.raises(ValueError, match="need a key"):
        pseudonymize(docs, b"")


def test_corpus_pii_is_replaced_and_can_be_restored(spark, corpus, corpus_texts):
    masked = pseudonymized_documents(spark, corpus)
    texts = values_by_key(masked, "text", "doc_id")
    pii_pattern = r"\+1 \(\d+\) \d+-\d+|[\w.]+@[\w.]+|\b\d+\.\d+\.\d+\.\d+\b"
    values = [
        (key, x)
        for key, text in corpus_texts.items()
        for x in re.findall(pii_pattern, text)
    ]
    assert len(values) > 20 and not any(value in texts[key] for key, value in values)
    restored = pseudonymize(masked, SAMPLE_KEY.encode(), restore=True)
    assert values_by_key(restored, "text", "doc_id") == corpus_texts
