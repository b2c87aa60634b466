"""Tests for exact matching of license names and fuzzy matching of license notices."""

from __future__ import annotations

import random

import pytest

from tallyframe.llm.licenses import scan_licenses
from tallyframe.llm.queries import license_findings
from tests.helpers import rows_by_key
from tests.llm.odd_rows import (
    documents,
    find_words,
    collect_and_check_passthrough,
    create_docs_df,
)

PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def find_license_phrases(text):
    words = [match[0] for match in find_words(text)]
    return len(words), [
        (pos, label)
        for pos in range(len(words))
        for phrase, label in PHRASES.items()
        if words[pos : pos + len(phrase.split())] == phrase.split()
    ]


def min_substring_edit_distance(notice, text):
    """Return the minimum edit distance between ``notice`` and any substring of ``text``."""
    row = [0] * (len(text) + 1)
    for i, notice_char in enumerate(notice, start=1):
        prev_row, row = row, [i]
        for j, char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (notice_char != char), prev_row[j + 1] + 1, row[j] + 1
                )
            )
    return min(row)


def test_seed_and_verify_has_no_false_negatives(spark):
    # Synthetic test data: a notice with random typos.
    notice = "released under the sample license terms"
    rng = random.Random(2)
    texts = []
    for i in range(600):
        chars = list(notice)
        for _ in range(i % 6):
            pos = rng.randrange(len(chars))
            chars[pos : pos + rng.randrange(2)] = rng.choice(["", "e", "é", "x", " "])
        texts.append(
            rng.choice(["", "so it is "]) + "".join(chars) + rng.choice(["", " here"])
        )
    result = scan_licenses(
        create_docs_df(spark, list(enumerate(texts))), notices={notice: "sample"}
    )
    for doc_id, row in rows_by_key(result, "doc_id").items():
        edits = min_substring_edit_distance(
            notice, f" {' '.join(texts[doc_id].split())} "
        )
        assert [match.edits for match in row.license_notices] == [edits] * (
            edits <= 3
        ), row.text


def test_selects_closest_notice_and_reports_original_text_offsets(spark):
    # Synthetic test data: the typos are deliberate.
    notices = [
        ("apache-2.0", "LICENSED under the Apahe\n * License -- Versi0n 2.0", 2),
        ("cc-by-nc", "Licensed under CC BY-NC 4.0", 0),
        ("gpl-3.0", "GNU Général Public License, version 3", 2),
        ("all-rights-reserved", "All rights reserved", 0),
        ("all-rights-reserved", "Al rights reserved", 1),
    ]
    text = "🧭 /* " + ". ".join(notice_text for _, notice_text, _ in notices) + " */"
    texts = [text, notices[-1][1], "an MIT-license", "all rights reversed"]
    rows = rows_by_key(
        scan_licenses(create_docs_df(spark, list(enumerate(texts)))), "doc_id"
    )
    assert [
        (x.label, text[x.start : x.end], x.edits) for x in rows[0].license_notices
    ] == notices
    assert [rows[doc_id].license_score for doc_id in range(4)] == [
        1,
        1 - 1 / 19,
        0.5,
        0,
    ]


def test_finds_license_names_in_edge_cases_and_at_end_of_long_text(spark):
    texts = ["MIT license mit_LICENSE", "submit license, mit licenses"]
    texts.append("é " * 300_000 + "mit license")
    docs = documents(
        spark, [*texts, "General\npublic 'License' Apache License"], "license_score"
    )
    for row in collect_and_check_passthrough(scan_licenses(docs), docs):
        matches = [tuple(match.values()) for match in row["license_names"]]
        assert (row["n_words"], matches) == find_license_phrases(row["text"])
        assert row["license_score"] == (0.5 if matches else 0)
    assert scan_licenses(docs.limit(0)).collect() == []
    with pytest.raises(ValueError, match="words in each"):
        scan_licenses(docs, notices={"...": "dots"})


def test_corpus_report_matches_brute_force(spark, corpus, corpus_texts):
    rows = rows_by_key(license_findings(spark, corpus), "doc_id")
    assert rows.keys() == corpus_texts.keys() and any(
        row.n_base for row in rows.values()
    )
    for doc_id, row in rows.items():
        num_words, matches = find_license_phrases(corpus_texts[doc_id])
        starts = [pos for pos, _ in matches]
        labels = sorted({label for _, label in matches})
        start_bounds = (min(starts, default=None), max(starts, default=None))
        assert tuple(row[1:6]) == (
            num_words,
            len(matches),
            *start_bounds,
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(","))
        if "Licensed under CC BY-NC 4.0" in corpus_texts[doc_id]:
            assert "cc-by-nc" in row.labels
