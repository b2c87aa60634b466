"""Tests for credential detection, linking and redaction. All credentials here are fake."""

from __future__ import annotations

import hashlib
import random
import re

from tallyframe.llm.credentials import KINDS, find_credentials, redact_credentials
from tallyframe.llm.queries import credential_findings
from tests.helpers import get_executed_plan, rows_by_key, values_by_key
from tests.llm.odd_rows import documents, collect_and_check_passthrough, create_docs_df

ACCESS_ID = "AKIA" + "MADEUP12" * 2
RANDOM_KEY = "MadeUp/Key+1" * 3
KEY_BLOCK = "-----BEGIN EC PRIVATE KEY-----{}-----END EC PRIVATE KEY-----"
PRIVATE_KEY = KEY_BLOCK.format(f"\nProc-Type: 4\n\n{'MadeUp' * 8}\nMadeUp==\n")
BEARER = "Bearer made.up-for_the.test"
FRAGMENTS = [
    *(PRIVATE_KEY, BEARER),
    *(
        ACCESS_ID,
        "AKIASHORT",
        RANDOM_KEY,
        "0123456789abcdef",
        "deadbeef",
        "user = ann",
        "login:",
    ),
    *(
        "password: hunter2",
        "PassWd='made-up-password'",
        "token=secret",
        '= "made.up.value.123"',
    ),
    *(
        "host=db.example.com:5432",
        "https://api.example.com/v1",
        "pg://bob:pw@db.example.com",
    ),
    *(
        "\n\n",
        "\n[staging]\n",
        "\n",
        "🧭é",
        "and some plain words in between",
        "endpoint =",
    ),
]


def reference_find_credentials(text, max_distance):
    scope_breaks = [m.end() for m in re.finditer(r"\n[ \t\r]*\n|\n(?=\[\w+\]\n)", text)]

    def get_scope_ids(start, end):
        return {
            sum(pos <= offset for pos in scope_breaks) for offset in (start, end - 1)
        }

    parts = [
        (*match.span(1), kind, get_scope_ids(*match.span(1)))
        for kind in KINDS
        for match in re.finditer(kind.pattern, text, re.ASCII)
        if re.search(kind.check, match[1])
    ]
    findings = []
    for start, end, kind, scopes in sorted(parts, key=lambda part: part[0]):
        linked_starts = {
            other_start
            for other_start, other_end, other_kind, other_scopes in parts
            if (other_kind.role == "secret") != (kind.role == "secret")
            and other_scopes & scopes
            if 0 <= max(other_start - end, start - other_end) <= max_distance
        }
        if linked_starts or not kind.weak:
            findings.append((kind.name, kind.role, start, end, sorted(linked_starts)))
    return findings


def test_links_match_brute_force_on_random_fragments_and_edge_cases(spark):
    rng = random.Random(1)
    separators = [" ", " ", ""]
    texts = [
        rng.choice(separators).join(rng.choices(FRAGMENTS, k=n % 25))
        for n in range(300)
    ]
    docs = documents(
        spark, [*texts, " ".join(rng.choices(FRAGMENTS, k=2000))], "credentials"
    )
    seen_kinds = set()
    for row in collect_and_check_passthrough(find_credentials(docs, reach=30), docs):
        findings = [tuple(part.values()) for part in row["credentials"]]
        assert findings == reference_find_credentials(row["text"] or "", 30), row[
            "text"
        ]
        seen_kinds.update(part[0] for part in findings)
    assert seen_kinds == {kind.name for kind in KINDS}
    assert find_credentials(docs.limit(0)).collect() == []


def test_redacts_weak_matches_only_near_complementary_match(spark):
    cases = {
        "password: hunter2": "password: hunter2",
        "user=ann host=db.example.com": "user=ann host=db.example.com",
        "user=ann password: hunter2": "user=* password: *",
        "user=ann\n\npassword: hunter2": "user=ann\n\npassword: hunter2",
        "user=ann\n[other]\npassword: hunter2": "user=ann\n[other]\npassword: hunter2",
        f"{ACCESS_ID}{' ' * 200}{RANDOM_KEY}": f"*{' ' * 200}*",
        f"{ACCESS_ID}{' ' * 201}{RANDOM_KEY}": f"*{' ' * 201}{RANDOM_KEY}",
        "🧭 pg://bob:pw@db.example.com/é🧭": "🧭 pg://*:*@*/é🧭",
        'token = "x0123456789abcdef0x" ': 'token = "*" ',
        PRIVATE_KEY: KEY_BLOCK.format("*"),
        KEY_BLOCK.format("your key here"): KEY_BLOCK.format("your key here"),
        KEY_BLOCK.format("MadeUp" * 8 + "-x" * 100_000): KEY_BLOCK.format("*"),
        BEARER: BEARER,
        f"curl -H '{BEARER}' https://api.example.com/v1": "curl -H 'Bearer *' https://*/v1",
        "": "",
        None: None,
    }
    masked = redact_credentials(create_docs_df(spark, list(enumerate(cases))), mask="*")
    assert values_by_key(masked, "text", "doc_id") == dict(enumerate(cases.values()))


def test_redacts_all_credentials_in_long_text(spark):
    docs = create_docs_df(
        spark, [(0, "é user=ann password=hunter2 and some more words\n" * 20_000)]
    )
    expected = "é user=* password=* and some more words\n" * 20_000
    assert redact_credentials(docs, mask="*").first().text == expected


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    # Fake secrets.
    cases = {
        "🧭 Token = '0123456789abcdef'": "assign:2:27,hex:11:27",
        "0123456789abcdefapi_key:made-up-value": "hex:0:17,assign:16:37",
        f"secret={ACCESS_ID}": "assign:0:27,access:7:27",
        "password = elevenchars": "",
        None: "",
    }
    create_docs_df(spark, list(enumerate(cases))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = rows_by_key(credential_findings(spark, str(tmp_path)), "doc_id")
    for doc_id, spans in enumerate(cases.values()):
        assert rows[doc_id].spans == spans
        assert rows[doc_id].base_sha256 == hashlib.sha256(spans.encode()).hexdigest()


def test_with_names_shifts_start_offsets_without_changing_links(spark):
    # Fake secrets. In the second text, only the keyword is within linking distance of the account.
    texts = ["user=ann token=made-up-value", "user=ann  token=made-up-value"]
    docs = create_docs_df(spark, list(enumerate(texts)))
    rows = rows_by_key(find_credentials(docs, reach=7, with_names=True), "doc_id")
    assert list(map(tuple, rows[0].credentials)) == [
        ("account", "identifier", 5, 8, [9]),
        ("assign", "secret", 9, 28, [5]),
    ]
    assert list(map(tuple, rows[1].credentials)) == [("assign", "secret", 10, 29, [])]


def test_corpus_report_includes_standalone_secrets(spark, corpus, corpus_texts):
    assign_pattern = r"(?ai)(?:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([\w+/.=-]+)"
    rules = [
        ("assign", assign_pattern, 12),
        ("access", "(AKIA[A-Z0-9]+)", 18),
        ("hex", "([0-9a-f]+)", 16),
    ]
    report = credential_findings(spark, corpus)
    assert not re.search("Python|Exchange", get_executed_plan(report))
    rows = rows_by_key(report, "doc_id")
    assert rows.keys() == corpus_texts.keys() and any(
        row.n_assign for row in rows.values()
    )
    for doc_id, row in rows.items():
        spans = sorted(
            (match.start(), rule_id, f"{kind}:{match.start()}:{match.end()}")
            for rule_id, (kind, pattern, min_length) in enumerate(rules)
            for match in re.finditer(pattern, corpus_texts[doc_id])
            if len(match[1]) >= min_length
        )
        rule_ids, serialized = [span[1] for span in spans], [span[2] for span in spans]
        assert [row.n_assign, row.n_access, row.n_hex] == [
            rule_ids.count(n) for n in range(3)
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert set(serialized) <= set(row.spans.split(","))
