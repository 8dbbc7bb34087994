"""Validate SimHash fingerprints, BK-trees and connected components against brute-force pairwise comparison."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from newsflow.llm.bk_tree import build_forest, search_forest
from newsflow.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
    simhash,
)
from newsflow.session import session_settings
from tests.comparison import collect_rows
from tests.llm.samples import (
    LOW_BROADCAST_LIMIT,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    count_row_values,
)
from tests.samples import make_df


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def signed(bits):
    return (bits + 2**63) % 2**64 - 2**63


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def find_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def find_pairs_within_radius(nodes, radius):
    return [
        (a, b)
        for a in nodes
        for b in nodes
        if a < b and hamming_distance(a, b) <= radius
    ]


def generate_clustered_fingerprints(seed):
    """Generate chains of fingerprints a few bit flips apart, plus a dense cluster varying in only 12 bits."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1, 2**63]
    for _ in range(400):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints += [
            (
                rng.choice(fingerprints) ^ flip_mask
                if rng.random() < 0.8
                else rng.getrandbits(64)
            )
        ]
    return sorted(
        {
            *map(signed, fingerprints),
            *(0x5555 << 20 | rng.getrandbits(12) for _ in range(300)),
        }
    )


def test_near_duplicates_match_brute_force(spark):
    variants = [
        f"{generate_text(seed, 400)} {generate_text(suffix_length, suffix_length)}"
        for seed in range(5)
        for suffix_length in range(12)
    ]
    rows = list(
        enumerate(
            [
                *variants,
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                "a b c d",
                "A B\nC D",
                "a b",
                generate_text(9, 70_000),
            ],
            -7,
        )
    )
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    components = find_components(
        fingerprints.values(), find_pairs_within_radius(fingerprints.values(), 2)
    )
    expected = [
        (
            doc_id,
            fingerprint,
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in components[fingerprint]
            ),
        )
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert max(map(len, components.values())) > 3
    actual_df = find_near_duplicates(make_documents_df(spark, rows))
    assert count_row_values(
        actual_df, "doc_id", "fingerprint", "component_id"
    ) == Counter(expected)


@pytest.mark.parametrize(
    "radius, tree_size, settings",
    [(2, 4096, {}), (2, 16, {}), (3, 16, LOW_BROADCAST_LIMIT), (1, 64, {})],
)
def test_connected_components_match_brute_force(spark, radius, tree_size, settings):
    nodes = generate_clustered_fingerprints(radius)
    fingerprints_df = make_df(
        spark, [{"fingerprint": node} for node in nodes], "fingerprint bigint"
    )
    with session_settings(spark, settings):
        edges = [
            (row["a"], row["b"])
            for row in collect_rows(
                link_fingerprints(fingerprints_df, radius, tree_size)
            )
        ]
    assert find_components(nodes, edges) == find_components(
        nodes, find_pairs_within_radius(nodes, radius)
    )


@pytest.mark.parametrize("radius", [0, 2, 64])
def test_search_returns_exactly_the_nodes_within_radius_in_target_tree(radius):
    nodes = np.random.default_rng(0).permutation(
        np.array(generate_clustered_fingerprints(0)).view(np.uint64)
    )
    offsets = np.array([0, 1, 300, len(nodes)])
    tree_ids = np.arange(len(nodes)) % 3
    matches = search_forest(
        nodes, build_forest(nodes, offsets), offsets, nodes, tree_ids, radius
    )
    in_tree = tree_ids[:, None] == np.repeat([0, 1, 2], np.diff(offsets))
    expected = np.nonzero(
        in_tree & (np.bitwise_count(nodes[:, None] ^ nodes) <= radius)
    )
    assert sorted(pair for batch in matches for pair in zip(*batch)) == list(
        zip(*expected)
    )


def test_deduplication_keeps_one_complete_row_per_component(spark):
    text = generate_text(1, 3000)
    rows = [
        (3, text),
        (3, text),
        (4, f"{text} more"),
        (None, text),
        (None, "no id"),
        (8, None),
        (9, " "),
    ]
    documents_df = make_documents_df(
        spark, rows + [(doc_id, "a third of all rows") for doc_id in range(100, 400)]
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert count_row_values(deduplicated_df, "doc_id", "text") == Counter(
        [(3, text), (None, "no id"), (8, None), (100, "a third of all rows")]
    )


def test_empty_input(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_shingles_span_block_boundaries(spark, short_blocks):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(size, size) for size in range(40)),
        f"one{' ' * 200}two",
        f"a b c{' ' * 200}",
    ]
    actual_df = make_documents_df(spark, enumerate(texts)).select(
        "text", simhash(col("text")).alias("bits")
    )
    assert count_row_values(actual_df, "text", "bits") == Counter(
        (text, reference_simhash(text)) for text in texts
    )
