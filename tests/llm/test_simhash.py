"""Test SimHash fingerprints, the Gray index and connected components against brute-force references."""

import random

import numpy as np
import pytest
import xxhash

from salesfloor.llm.components import connected_components
from salesfloor.llm.gray_index import GrayIndex, Nodes, find_near_duplicate_edges
from salesfloor.llm.simhash import drop_near_copies, find_near_duplicates
from salesfloor.session import create_local_df
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    sort_rows,
    generate_text,
)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def generate_clustered_hashes(seed):
    """Generate random hashes, random walks from some of them, and a dense cluster.

    The cluster makes up about a third of the hashes, and its members differ only in the lowest bits.
    """
    rng = random.Random(seed)
    hashes = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(300))]
    for _ in range(700):
        hashes.append(
            rng.choice(hashes)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    hashes += [hashes[5] ^ rng.getrandbits(20) for _ in range(500)]
    return np.unique(np.array(hashes, np.uint64))


def brute_force_near_pairs(hashes, max_distance):
    return np.argwhere(
        np.triu(np.bitwise_count(hashes[:, None] ^ hashes) <= max_distance, 1)
    )


@pytest.mark.parametrize(
    ("distance", "page_size"), [(3, 65_536), (3, 16), (0, 50), (6, 100)]
)
def test_edges_yield_same_components_as_brute_force(spark, distance, page_size):
    hashes = generate_clustered_hashes(distance)
    signed_hashes = hashes.view(np.int64)
    fingerprints_df = create_local_df(
        spark, signed_hashes[:, None].tolist(), "fingerprint long"
    )
    edges = find_near_duplicate_edges(
        fingerprints_df, GrayIndex(distance, page_size)
    ).collect()
    expected = reference_connected_components(
        signed_hashes.tolist(),
        signed_hashes[brute_force_near_pairs(hashes, distance)].tolist(),
    )
    assert reference_connected_components(signed_hashes.tolist(), edges) == expected


def test_tree_search_finds_each_near_pair_in_bucket_once():
    hashes = np.unique(
        np.random.default_rng(1).integers(2**13, size=1500, dtype=np.uint64)
    )
    actual = np.concatenate(
        [
            np.column_stack(pair)
            for pair in GrayIndex(3).near_pairs(Nodes.leaves(hashes))
        ]
    )
    assert sorted(actual.tolist()) == brute_force_near_pairs(hashes, 3).tolist()


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(2).sample(range(-100, 100), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((999, n) for n in range(200, 700)),
        (1000, 1001),
        (1001, 1002),
        (1002, 1000),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual_df = connected_components(
        create_local_df(
            spark, [*edges, edges[0], (5000, 5000), (None, 1)], "a long, b long"
        )
    )
    assert sorted(actual_df.collect()) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    texts = [
        *EDGE_CASE_TEXTS,
        "one two",
        "a b c",
        "A\tB\nC",
        "a b c d",
        "É b c",
        "é b c",
        generate_text(rng, 70_000),
    ]
    for _ in range(8):
        words = generate_text(rng, 500).split()
        for _ in range(6):
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    texts += [texts[-1]] * 30
    rng.shuffle(texts)
    return [*enumerate(texts), (0, texts[0])]


@pytest.fixture(scope="module")
def expected(rows):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    components = reference_connected_components(fingerprints, edges)
    assert len(set(components.values())) < len(set(fingerprints.values()))
    return [(doc_id, fingerprints[doc_id], components[doc_id]) for doc_id, _ in rows]


def test_fingerprints_and_components_match_brute_force(spark, rows, expected):
    actual = find_near_duplicates(documents(spark, rows)).collect()
    assert sorted(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == sorted(expected)


def test_keeps_one_row_per_component(spark, rows, expected):
    null_id_rows = [
        (None, rows[5][1]),
        (None, "a text without an id"),
        (None, "and quite another one"),
    ]
    docs = documents(spark, [*rows, *null_id_rows])
    actual = assert_columns_preserved(drop_near_copies(docs), docs)
    representatives = {rows[component_id] for _, _, component_id in expected}
    assert sort_rows(row[:2] for row in actual) == sort_rows(
        [*representatives, *null_id_rows[1:]]
    )
