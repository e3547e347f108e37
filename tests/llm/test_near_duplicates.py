import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    with_conflicting_columns,
    documents,
    generate_text,
    read_rows,
)
from tillscope.llm import queries
from tillscope.llm.components import connected_components
from tillscope.llm.near_duplicates import (
    bucket_masks,
    find_similarity_edges,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tillscope.sources.tables import create_literal_table

UINT64_MASK = 2**64 - 1
NEAR_DUPLICATE_ROWS = [
    (100 + n, f"{generate_text('original', 600)} {n}") for n in range(12)
]


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_component_roots(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_roots_within_radius(simhashes, radius):
    pairs = combinations(set(simhashes), 2)
    return find_component_roots(
        simhashes, [(a, b) for a, b in pairs if (a ^ b).bit_count() <= radius]
    )


def expected_groups(rows):
    simhashes = [fingerprint(text) for _, text in rows]
    roots = find_roots_within_radius(simhashes, 4)
    root_id_pairs = [
        (roots[simhash], doc_id)
        for simhash, (doc_id, _) in zip(simhashes, rows)
        if doc_id is not None
    ]
    min_id_by_root = dict(sorted(root_id_pairs, reverse=True))
    return [
        (doc_id, simhash, min_id_by_root.get(roots[simhash]))
        for simhash, (doc_id, _) in zip(simhashes, rows)
    ]


def test_edge_case_groups_match_brute_force(spark):
    rows = [*EDGE_CASE_ROWS, *NEAR_DUPLICATE_ROWS]
    actual = near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert to_multiset(
        (doc_id, simhash & UINT64_MASK, component_id)
        for doc_id, simhash, component_id in actual
    ) == to_multiset(expected_groups(rows))
    assert {row.component_id for row in actual if row.doc_id in range(100, 112)} == {
        100
    }


@pytest.mark.parametrize(("radius", "tile_rows"), [(4, 512), (4, 16), (7, 40), (0, 16)])
def test_edges_preserve_connectivity_in_dense_clusters_and_long_chains(
    spark, radius, tile_rows
):
    rng = random.Random(radius)

    def flip_bits(simhash, n_bits, bit_width=64):
        return simhash ^ sum(1 << bit for bit in rng.sample(range(bit_width), n_bits))

    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for step in range(150):
        chain.append(flip_bits(chain[-1], radius + (step % 10 == 0)))
    dense_cluster = [
        flip_bits(centre, rng.randint(1, 8), bit_width=30) for _ in range(500)
    ]
    simhashes = sorted(
        {*chain, *dense_cluster, *[rng.getrandbits(64) for _ in range(200)]}
    )
    signed_simhashes = np.array(simhashes, np.uint64).view(np.int64).tolist()
    fingerprints_df = create_literal_table(
        spark, zip(signed_simhashes), "fingerprint long"
    )
    edges = find_similarity_edges(fingerprints_df, radius, tile_rows).collect()
    actual = find_component_roots(
        simhashes, [(src & UINT64_MASK, dst & UINT64_MASK) for src, dst in edges]
    )
    assert actual == find_roots_within_radius(simhashes, radius)


@pytest.mark.parametrize("count", [0, 10**6, 10**8, 10**10, 10**11])
def test_pairs_within_radius_share_a_bucket_at_any_corpus_size(count):
    rng = random.Random(count)
    masks = bucket_masks(count, 4)
    for _ in range(500):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(differing_bits & mask == 0 for mask in masks)
    assert count / 2 ** min((mask & UINT64_MASK).bit_count() for mask in masks) < 512


def test_connected_components_on_long_path_and_large_star_graphs(spark):
    path = random.Random(0).sample(range(-100, 100), 200)
    edges = [
        *zip(path, path[1:]),
        *[(500, leaf) for leaf in range(300, 700) if leaf != 500],
    ]
    edges_df = create_literal_table(
        spark, [*edges, *edges[:5], (900, 900)], "one long, other long"
    )
    expected = find_component_roots({node for edge in edges for node in edge}, edges)
    assert to_multiset(connected_components(edges_df)) == to_multiset(expected.items())


def test_keeps_exactly_one_row_per_group(spark, without_broadcasts):
    rows = [
        *EDGE_CASE_ROWS,
        *NEAR_DUPLICATE_ROWS,
        (None, NEAR_DUPLICATE_ROWS[3][1]),
        *[(None, generate_text("twice"))] * 2,
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and not to_multiset(
        deduplicated
    ) - to_multiset(docs)
    groups = expected_groups(rows)
    roots = find_roots_within_radius([simhash for _, simhash, _ in groups], 4)
    actual = [
        (roots[fingerprint(row.text)], row.doc_id) for row in deduplicated.collect()
    ]
    assert to_multiset(actual) == to_multiset(
        {(roots[simhash], min_id) for _, simhash, min_id in groups}
    )


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, medium_dir):
    expected = expected_groups(read_rows(spark, medium_dir))
    expected_hex = [
        (doc_id, f"{simhash:016x}", min_id) for doc_id, simhash, min_id in expected
    ]
    assert to_multiset(queries.simhash_groups(spark, medium_dir)) == to_multiset(
        expected_hex
    )
