"""Test WARC write/read round trips and capture index ordering."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import functions as F

from tallyframe.llm.capture_index import (
    INDEX_ORDER,
    build_capture_index,
    get_capture_history,
    loser_tree_merge,
    url_key,
)
from tallyframe.llm.queries import archived_captures
from tallyframe.llm.warc import read_archives, read_warc, write_warc
from tallyframe.llm.warc_records import decode
from tallyframe.operators import joins
from tests.helpers import at, create_df, rows_by_key, records, values_by_key

PAGES_SCHEMA = "page_id bigint, url string, html string, seen timestamp_ntz"
NOON = at("2024-03-10 12:00:00.000001")
EPOCH = at("1970-01-01")
# Synthetic payload that mimics the boundary between two WARC records.
EDGE_CASE_PAYLOAD = "🧭\x00\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"


@settings(derandomize=True, database=None)
@given(st.lists(st.lists(st.integers(0, 9), max_size=6), max_size=13))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(loser_tree_merge([sorted(run) for run in runs])) == sorted(
        sum(runs, [])
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    long_html = random.Random(0).randbytes(2_500_000).hex()
    cases = [
        (
            (5, "http://a/", EDGE_CASE_PAYLOAD, NOON),
            (5, "http://a/", NOON, None, EDGE_CASE_PAYLOAD),
        ),
        (
            (9, "http://b/ x\r\ny", EDGE_CASE_PAYLOAD, None),
            (9, "http://b/%20x%0D%0Ay", EPOCH, 5, None),
        ),
        (
            (None, "http://é/", EDGE_CASE_PAYLOAD, NOON),
            (None, "http://é/", NOON, 5, None),
        ),
        ((5, "http://z/", EDGE_CASE_PAYLOAD, NOON), (5, "http://z/", NOON, 5, None)),
        ((0, None, None, NOON), (0, "about:blank", NOON, None, "")),
        ((2, "", "", NOON), (2, "about:blank", NOON, 0, None)),
        ((3, "http://c/", long_html, NOON), (3, "http://c/", NOON, None, long_html)),
        *[((4, "http://d/", "again", NOON), (4, "http://d/", NOON, None, "again"))] * 2,
    ]
    colliding_cols = dict.fromkeys(
        ["payload", "content", "original", "captured_at"], F.lit(1)
    )
    pages = create_df(spark, [page for page, _ in cases], PAGES_SCHEMA).withColumns(
        colliding_cols
    )
    warc_dir = f"{tmp_path}/a folder"
    assert (
        sum(
            row.records
            for row in write_warc(pages, warc_dir, time_column="seen").collect()
        )
        == 9
    )
    result = records(
        read_warc(spark, warc_dir).withColumn("html", F.col("payload").cast("string"))
    )
    fields = ("page_id", "url", "captured_at", "refers_to", "html")
    assert Counter(tuple(map(row.get, fields)) for row in result) == Counter(
        x for _, x in cases
    )
    for row in result:
        archive_bytes = (tmp_path / "a folder/archives" / row["file"]).read_bytes()
        record = gzip.decompress(archive_bytes[row["offset"] :][: row["length"]])
        assert row["record_type"] == ("revisit" if row["html"] is None else "response")
        assert record.startswith(
            f"WARC/1.1\r\nWARC-Type: {row['record_type']}\r\n".encode()
        )
        assert record.endswith(b"\r\n\r\n" + (row["payload"] or b"") + b"\r\n\r\n")


def test_reads_only_committed_files_and_fails_on_truncation(spark, tmp_path):
    pages = create_df(
        spark, [(n, "http://a/", "tiny", None) for n in range(3)], PAGES_SCHEMA
    ).coalesce(1)
    files = write_warc(
        pages, str(tmp_path), min_revisit_bytes=5, file_bytes=1
    ).collect()
    first_file = tmp_path / "archives" / files[0].file
    # Simulate a partial file left by an executor that failed mid-write.
    (tmp_path / "archives/lost.warc.gz").write_bytes(first_file.read_bytes()[:40])
    assert len(files) == 3
    record_types = [
        row.record_type for row in read_warc(spark, str(tmp_path)).collect()
    ]
    assert record_types == ["response"] * 3
    with pytest.raises(AnalysisException, match="already exists"):
        write_warc(pages, str(tmp_path))
    first_file.write_bytes(first_file.read_bytes()[:40])
    with pytest.raises(PythonException, match="ends inside the record"):
        read_warc(spark, str(tmp_path)).collect()


def make_external_record(warc_type, day, block, *fields):
    """Build a synthetic WARC record formatted as a third-party crawler might write it."""
    headers = [
        "WARC/1.0",
        f"warc-type:{warc_type}",
        f"WARC-Date: 2024-03-0{day}T00:00:00Z",
        *fields,
    ]
    headers += ["WARC-Record-ID: <urn:x>", "WARC-Target-URI: <http://a.example/>"]
    headers += [f"Content-Length: {len(block)}"]
    return b"\r\n\r\n".join(["\r\n".join(headers).encode(), block, b""])


def test_builds_capture_history_from_third_party_archives(spark, tmp_path):
    content_type = "Content-Type: application/http; msgtype=response"
    digest = base64.b32encode(hashlib.sha1(b"page").digest()).decode()
    archives = {
        "later.warc.gz": [
            make_external_record(
                "revisit", 3, b"", content_type, f"WARC-Payload-Digest: sha1:{digest}"
            ),
            make_external_record("resource", 2, b"page", "Content-Type: text/plain"),
        ],
        "earlier.warc.gz": [
            make_external_record("request", 1, b"GET / HTTP/1.1\r\n\r\n"),
            make_external_record(
                "response", 1, b"HTTP/1.0 200 OK\nServer: caf\xe9\n\npage", content_type
            ),
        ],
        "bare.warc.gz": [make_external_record("warcinfo", 1, b"software: none")],
    }
    for name, warc_records in archives.items():
        (tmp_path / name).write_bytes(b"".join(map(gzip.compress, warc_records)))
    files = create_df(
        spark, [(name,) for name in [*archives, *archives, None]], "file string"
    )
    captures = read_archives(files, str(tmp_path), payloads=False)
    assert captures.rdd.getNumPartitions() >= len(archives)
    history = get_capture_history(
        build_capture_index(captures, f"{tmp_path}/index"), "a.example"
    )
    assert history.select(
        "record_type", "payload_bytes", "payload_digest"
    ).collect() == [
        ("response", 4, digest),
        ("resource", 4, digest),
        ("revisit", None, digest),
    ]


@pytest.mark.parametrize(
    ("record", "complaint"),
    [
        (b"no record", "exactly one whole"),
        (make_external_record("resource", 1, b"page")[:-6], "exactly one whole"),
        (make_external_record("warcinfo", 1, b"") * 2, "exactly one whole"),
        (
            make_external_record(
                "resource", 1, b"x", f"WARC-Payload-Digest: sha1:{'A' * 32}"
            ),
            "damaged",
        ),
    ],
)
def test_decode_rejects_corrupt_records(record, complaint):
    with pytest.raises(ValueError, match=complaint):
        decode(record)


def test_empty_input_produces_no_files_and_empty_index(spark, tmp_path):
    assert write_warc(create_df(spark, [], PAGES_SCHEMA), str(tmp_path)).collect() == []
    captures = read_warc(spark, str(tmp_path), payloads=False)
    assert build_capture_index(captures, f"{tmp_path}/index").collect() == []


def test_url_key_canonicalizes_equivalent_urls(spark):
    expected = {
        "https://WWW.Example.com:443/a/?b=2&a=1#top": "com,example)/a?a=1&b=2",
        "http://ann@example.com/a?a=1&b=2": "com,example)/a?a=1&b=2",
        "http://m.example.com:8080": "com,example,m:8080)/",
        "no url\n": "no url\n)/",
    }
    urls = create_df(spark, [(url,) for url in expected], "url string")
    assert (
        values_by_key(urls.withColumn("key", url_key(urls.url)), "key", "url")
        == expected
    )


def test_index_stays_balanced_and_sorted_with_skewed_url_and_payload(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    pages = spark.range(3000, numPartitions=5).selectExpr(
        "id AS page_id",
        "if(id % 3 = 0, 'http://www.hot.example/', concat('http://h', id % 70, '.example')) AS url",
        "if(id % 3 = 0, 'hot', string(id)) AS html",
        "timestamp_seconds(pmod(hash(id), 500)) AS seen",
    )
    write_warc(pages, str(tmp_path), time_column="seen")
    captures = read_warc(spark, str(tmp_path), payloads=False).withColumn(
        "index_part", F.lit("x")
    )
    index = build_capture_index(captures, f"{tmp_path}/index", captures_per_range=300)
    rows = records(index.orderBy(*INDEX_ORDER))
    sort_keys = [(row["url_key"], row["captured_at"], row["page_id"]) for row in rows]
    assert sort_keys == sorted(set(sort_keys)) and len(sort_keys) == 3000
    assert max(Counter(row["index_part"] for row in rows).values()) < 500
    history = records(get_capture_history(index, "https://hot.example"))
    assert history == [row for row in rows if row["page_id"] % 3 == 0]
    assert Counter(row["refers_to"] for row in history) == {None: 1, 0: 999}


def test_index_preserves_nulls_and_duplicates(spark, tmp_path):
    rows = [
        (None, None, None),
        ("a", None, 7),
        ("a", EPOCH, None),
        *[("a", EPOCH, -1)] * 3,
    ]
    captures = create_df(
        spark, rows[::-1], "url string, captured_at timestamp_ntz, page_id bigint"
    )
    index = build_capture_index(captures, f"{tmp_path}/index").orderBy(*INDEX_ORDER)
    assert [tuple(row[:3]) for row in index.collect()] == rows


def test_corpus_report_has_metadata_for_every_payload(spark, corpus):
    expected, first_page_ids = {}, {}
    for page in pq.read_table(f"{corpus}/pages.parquet").sort_by("page_id").to_pylist():
        payload, page_id = (page["html"] or "").encode(), page["page_id"]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if payload in first_page_ids else "response"
        expected[page_id] = (
            page_id,
            len(payload),
            digest,
            record_type,
            first_page_ids.get(payload),
        )
        first_page_ids.setdefault(payload, page_id)
    rows = rows_by_key(archived_captures(spark, corpus), "page_id")
    assert {page_id: tuple(row[:5]) for page_id, row in rows.items()} == expected
