"""Test SimHash fingerprints, Hamming pairs and near-duplicate groups against brute force."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tallyframe.llm import anchors
from tallyframe.llm.anchors import find_hamming_pairs
from tallyframe.llm.components import connected_components
from tallyframe.llm.queries import simhash_groups
from tallyframe.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tallyframe.operators import joins
from tests.helpers import create_df, records, values_by_key
from tests.llm.odd_rows import ascii_lower, documents


def reference_simhash(text):
    words = ascii_lower(text).encode().split()
    starts = range(max(len(words) - 2, 1)) if words else ()
    hashes = Counter(xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in starts)
    votes = [
        sum(count for value, count in hashes.items() if value >> bit & 1)
        for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * votes[bit] > len(starts))


def groups_of(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def reference_groups(rows):
    """Yield each row's ID, its fingerprint and the minimum ID in its near-duplicate group."""
    fingerprints = [reference_simhash(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    for group in groups_of(range(len(rows)), edges):
        min_id = min({rows[i][0] for i in group} - {None}, default=None)
        yield from ((rows[i][0], fingerprints[i], min_id) for i in group)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_finds_all_hamming_pairs_in_sparse_and_dense_clusters(
    spark, tmp_path, distance
):
    rng, values = random.Random(distance), set()
    dense_clusters = [(0, 300), (2**64 - 1, 300), (rng.getrandbits(64), 300)]
    for centre, count in dense_clusters + [(rng.getrandbits(64), 8) for _ in range(40)]:
        for i in range(count):
            flipped_bits = rng.sample(range(i % 2 * 32, 64), rng.randint(0, 3))
            values.add(centre ^ sum(1 << bit for bit in flipped_bits))
    unsigned = np.array(sorted(values), np.uint64)
    signed = unsigned.view(np.int64).tolist()
    is_near = np.bitwise_count(unsigned[:, None] ^ unsigned) <= distance
    expected = {
        frozenset((signed[a], signed[b])) for a, b in np.argwhere(np.triu(is_near, 1))
    }
    df = create_df(spark, [(value,) for value in signed], "fingerprint bigint")
    pairs = records(find_hamming_pairs(df, distance, str(tmp_path)))
    assert {frozenset(pair.values()) for pair in pairs} == expected
    assert spark.read.parquet(f"{tmp_path}/crowded").count() == 3


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_finds_isolated_pairs_for_all_bit_positions(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    masks = np.array(
        sorted({1 << a | 1 << b for a in range(64) for b in range(64)}), np.uint64
    )
    fingerprints = np.random.default_rng(0).integers(
        2**64, size=len(masks), dtype=np.uint64
    )
    expected = (
        np.column_stack([fingerprints, fingerprints ^ masks]).view(np.int64).tolist()
    )
    df = create_df(
        spark, [(value,) for pair in expected for value in pair], "fingerprint bigint"
    )
    pairs = records(find_hamming_pairs(df, 2, str(tmp_path)))
    assert {frozenset(pair.values()) for pair in pairs} == set(map(frozenset, expected))


def test_null_and_duplicate_fingerprints_add_no_pairs(spark, tmp_path):
    values = [None, None, 0, 0, 3, -(2**63), -1, -1]
    df = create_df(spark, [(value,) for value in values], "fingerprint bigint")
    pairs = records(find_hamming_pairs(df, 2, str(tmp_path)))
    assert {tuple(sorted(pair.values())) for pair in pairs} == {(0, 3), (-(2**63), 0)}


def test_unrelated_fingerprints_map_to_few_anchors(spark, tmp_path, monkeypatch):
    original_visits, row_counts = anchors._visits, []

    def spy_visits(*args):
        visits_df = original_visits(*args)
        row_counts.append(visits_df.count())
        return visits_df

    monkeypatch.setattr(anchors, "_visits", spy_visits)
    find_hamming_pairs(
        spark.range(2000).selectExpr("xxhash64(id) AS fingerprint"), 2, str(tmp_path)
    )
    assert 2000 <= sum(row_counts) < 2000 * 10


def test_connected_components_merge_across_small_partitions(spark, tmp_path):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(400)] + [
        (-(2**63), 1000 + n) for n in range(300)
    ]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(250)
    ]
    edges = rng.sample(edges * 2, 2 * len(edges))
    edges_df = create_df(spark, edges, "a bigint, b bigint")
    labels = values_by_key(
        connected_components(edges_df, str(tmp_path), 150), "component", "node"
    )
    nodes = {node for edge in edges for node in edge}
    assert groups_of(nodes, labels.items()) == groups_of(nodes, edges)
    assert len(set(labels.values())) == len(groups_of(nodes, edges))
    assert (tmp_path / "step-2").exists()


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_groups_and_deduplicates_edge_case_rows(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    words = [f"w{i}" for i in range(1500)]
    windows = [" ".join(words[start : start + 1000]) for start in range(0, 120, 3)]
    texts = [
        *windows,
        *["A hot\ttext", "a  HOT text"] * 15,
        "long " * 70_000 + "text " * 70_001,
    ]
    docs = documents(spark, texts, "fingerprint", "is_first", "text_hash")
    expected = Counter(reference_groups(docs.select("doc_id", "text").collect()))
    result = near_duplicate_groups(docs).collect()
    assert (
        Counter((x.id, x.fingerprint % 2**64, x.component_id) for x in result)
        == expected
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and set(deduped_df.collect()) <= set(
        docs.collect()
    )
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        {row[2] for row in expected}
    )
    assert len({row[1] for row in expected}) > len({row[2] for row in expected})


def test_deduplicating_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, []).limit(0)).collect() == []


def test_corpus_report_matches_brute_force(spark, corpus, corpus_texts):
    expected = {
        (a, f"{b:016x}", c) for a, b, c in reference_groups(list(corpus_texts.items()))
    }
    assert sorted(map(tuple, simhash_groups(spark, corpus).collect())) == sorted(
        expected
    )
