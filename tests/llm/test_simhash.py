"""Tests for SimHash grouping against reference fingerprints and an all-pairs comparison."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from gapsignals.llm import simhash
from gapsignals.llm.components import find_connected_components
from gapsignals.llm.queries import simhash_groups
from gapsignals.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    build_fingerprint_edges,
)
from tests.compare import values
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    ascii_lower,
    make_documents_from_texts,
    shuffled_prose,
    split_words,
)


def plain_fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        words[start : start + 4]
        for start in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest() for shingle in shingles
    ]
    hashes = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted([find_root(a), find_root(b)])
        parent[high] = low
    return [find_root(node) for node in nodes]


def find_near_duplicate_pairs(fingerprints, max_distance):
    fingerprints = np.array(fingerprints, np.uint64)
    return np.argwhere(
        np.triu(
            np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance, 1
        )
    )


def flip_bits(fingerprint, bits):
    return fingerprint ^ sum(1 << bit for bit in bits)


def collect_links(spark, fingerprints, max_distance):
    signed = np.array(fingerprints, np.uint64).view(np.int64)
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": signed}))
    edges_df = build_fingerprint_edges(fingerprints_df, max_distance)
    index_by_fingerprint = {
        fingerprint: i for i, fingerprint in enumerate(signed.tolist())
    }
    return [
        sorted([index_by_fingerprint[a], index_by_fingerprint[b]])
        for a, b in edges_df.collect()
    ]


def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "a b c d e", shuffled_prose(0, 150_000)]
    fingerprints = values(
        simhash.with_fingerprints(make_documents_from_texts(spark, texts)),
        "fingerprint",
    )
    assert [signed % 2**64 for signed in fingerprints] == list(
        map(plain_fingerprint, texts)
    )


def test_query_matches_all_pairs_comparison(spark, sample_dir, sample_docs):
    fingerprints = [plain_fingerprint(doc["text"]) for doc in sample_docs]
    roots = reference_connected_components(
        range(len(fingerprints)), find_near_duplicate_pairs(fingerprints, 4).tolist()
    )
    assert len(set(roots)) < len(set(fingerprints))
    assert values(simhash_groups(spark, sample_dir), "fingerprint", "component_id") == [
        (f"{fingerprint:016x}", sample_docs[root]["doc_id"])
        for fingerprint, root in zip(fingerprints, roots)
    ]


@pytest.mark.parametrize("max_distance", [1, 3, 4, 7])
def test_finds_each_near_duplicate_pair_once_regardless_of_bit_positions(
    spark, max_distance
):
    rng = random.Random(max_distance)
    centers = [rng.getrandbits(64) for _ in range(600)]
    perturbed = [
        flip_bits(c, rng.sample(range(64), rng.randint(1, max_distance + 1)))
        for c in centers
    ]
    fingerprints = centers + perturbed
    expected = find_near_duplicate_pairs(fingerprints, max_distance).tolist()
    assert sorted(collect_links(spark, fingerprints, max_distance)) == expected


@pytest.mark.usefixtures("large_scale")
@pytest.mark.parametrize("tile", [150, 40], ids=["whole variants", "divided variants"])
def test_tiling_skewed_buckets_preserves_connected_components(spark, monkeypatch, tile):
    monkeypatch.setattr(simhash, "TILE", tile)
    rng = random.Random(0)
    center = rng.getrandbits(64)
    dense = {
        flip_bits(center, rng.sample(range(64), rng.randint(0, 5))) for _ in range(400)
    }
    # These fingerprints share a whole segment, but most are far apart in Hamming distance.
    sparse = {rng.getrandbits(22) << 42 for _ in range(400)}
    # Flip two bits in each other segment, so these neighbors can only match in the skewed bucket.
    segments = range(21, 42), range(42, 64)
    for fingerprint in sorted(sparse)[:99]:
        sparse.add(
            flip_bits(
                fingerprint, [bit for bits in segments for bit in rng.sample(bits, 2)]
            )
        )
    fingerprints = sorted(dense | sparse)
    nodes = range(len(fingerprints))
    pairs = find_near_duplicate_pairs(fingerprints, 4).tolist()
    edges = collect_links(spark, fingerprints, 4)
    assert reference_connected_components(
        nodes, edges
    ) == reference_connected_components(nodes, pairs)


def test_connected_components_handle_long_chains_and_large_stars(spark):
    chain = random.Random(0).sample(range(-50, 50), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((3000, leaf) for leaf in range(1000, 3000)),
        (77, 77),
    ]
    roots = dict(
        find_connected_components(
            spark.createDataFrame(edges, "a bigint, b bigint")
        ).collect()
    )
    assert roots == dict.fromkeys(range(-49, 50), -50) | dict.fromkeys(
        range(1001, 3001), 1000
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    text_a, text_b, text_c = (shuffled_prose(seed, 3000) for seed in range(3))
    rows = [
        (None, text_a),
        (7, f"{text_a} more"),
        (8, text_a.upper()),
        (None, text_b),
        (None, text_b),
    ]
    rows += [(8, text_c), (8, text_c), (1, None), (2, " ")]
    docs = corpus.with_clashing_columns(make_documents_df(spark, rows))
    groups_df = find_near_duplicates(docs).select("doc_id", "component_id").fillna(-1)
    expected_groups = [
        (-1, -1),
        (-1, -1),
        (-1, 7),
        (1, 1),
        (2, 1),
        (7, 7),
        (8, 7),
        (8, 8),
        (8, 8),
    ]
    assert values(groups_df, "doc_id", "component_id") == expected_groups
    deduped_df = drop_near_duplicates(docs)
    expected_rows = [(None, text_b), (1, None), (7, f"{text_a} more"), (8, text_c)]
    assert values(deduped_df, "doc_id", "text") == expected_rows
    corpus.assert_input_columns_preserved(deduped_df)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_from_texts(spark, [])).isEmpty()
