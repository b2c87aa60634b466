"""Tests for Order MinHash signatures and how edits affect their similarity."""

from __future__ import annotations

import random
import re
import struct
from collections import Counter

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyframe.llm.order_minhash import (
    signature_to_hex,
    signature_similarity,
    with_signatures,
)
from tests.helpers import get_executed_plan, create_df, values_by_key
from tests.llm.odd_rows import documents, collect_and_check_passthrough, create_docs_df


def chained_hash(*parts):
    """Compute Spark's multi-column ``xxhash64`` from the bytes of each value."""
    value = 42
    for part in parts:
        value = xxh64_intdigest(part, value)
    return value - (value >> 63 << 64)


def selected_tuples(text, k, tuple_size, num_orders):
    tokens = re.findall(r"[^\s⺀-鿿]+|\S", text or "", re.ASCII)
    starts = range(max(len(tokens) - k + 1, 1))
    kmers = [
        chained_hash(*(token.encode() for token in tokens[i : i + k])) for i in starts
    ]
    counts, hashes = Counter(), []
    for kmer in kmers:
        digest = chained_hash(
            struct.pack("<q", kmer >> 30 << 30), struct.pack("<i", counts[kmer])
        )
        hashes.append((digest >> 30 << 30) + 2**63)
        counts[kmer] += 1
    for order in range(num_orders):
        ranked = sorted(
            starts, key=lambda i: (hashes[i] - order * 2**64 // num_orders) % 2**64
        )
        yield [kmers[i] for i in sorted(ranked[:tuple_size])]


@pytest.mark.parametrize("sizes", [(2, 2, 32), (1, 3, 5)])
def test_signatures_match_reference_implementation(spark, sizes):
    rng = random.Random(5)
    texts = [" ".join(rng.choices("abcdé", k=count)) for count in [*range(40), 30_000]]
    docs = documents(spark, texts, "signature")
    signatures = with_signatures(docs, **dict(zip(("k", "selected", "orders"), sizes)))
    rows = collect_and_check_passthrough(signatures, docs)
    tuples = [
        (i, list(selected_tuples(row["text"], *sizes))) for i, row in enumerate(rows)
    ]
    tuples_df = create_df(spark, tuples, "at int, tuples array<array<bigint>>")
    hashed = tuples_df.withColumn("hashes", F.transform("tuples", lambda x: F.hash(x)))
    assert values_by_key(hashed, "hashes", "at") == dict(
        enumerate(row["signature"] for row in rows)
    )
    assert not re.search("Python|Exchange", get_executed_plan(signatures))
    assert with_signatures(docs.limit(0)).collect() == []


def test_similarity_decreases_with_edits_reordering_and_repetition(spark):
    words = [f"w{i}" for i in range(2000)]
    blocks = [words[start : start + 50] for start in range(0, 2000, 50)]
    variants = [
        words,
        [word if i % 100 else "edit" for i, word in enumerate(words)],
        [word if i % 10 else "edit" for i, word in enumerate(words)],
        [word if i % 3 else "edit" for i, word in enumerate(words)],
        sum(blocks[::-1], []),
        words * 4,
    ]
    docs = create_docs_df(spark, list(enumerate(map(" ".join, variants))))
    signatures = with_signatures(docs, orders=256)
    original = F.lit(signatures.filter("doc_id = 0").first().signature)
    similarity = values_by_key(
        signatures.withColumn(
            "x", signature_similarity(signatures.signature, original)
        ),
        "x",
        "doc_id",
    )
    assert (
        1 == similarity[0] > similarity[1] > 0.8 > similarity[2] > 0.25 > similarity[3]
    )
    # Both have almost the same set of k-mers as the original.
    assert similarity[4] < 0.15 and similarity[5] < 0.15


def test_hex_signature_has_eight_digits_per_hash(spark):
    assert (
        spark.range(1).select(signature_to_hex(F.lit([10, -1]))).first()[0]
        == "0000000affffffff"
    )
