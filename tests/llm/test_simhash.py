import random

import numpy as np
import pytest

from salesloom.llm import queries, simhash
from salesloom.llm.bit_slices import find_close_pairs
from salesloom.llm.components import connected_components
from tests.llm import brute_force
from tests.llm.brute_force import assert_same_rows, groups_within
from tests.llm.made_up import edge_case_documents, generate_text


def fingerprint_cluster(seed, size, n_low_bits):
    """Generate signed fingerprints by flipping up to 7 of a random centre's lowest bits."""
    rng = random.Random(seed)
    centre = rng.getrandbits(64) - 2**63
    bit_flips = (rng.sample(range(n_low_bits), rng.randint(0, 7)) for _ in range(size))
    return sorted({centre ^ sum(1 << bit for bit in bits) for bits in bit_flips})


def near_duplicate_documents():
    words = generate_text(7, 1500).split()
    return [
        (2000 + i, " ".join([*words[:i], "CHANGED", *words[i + 1 :]]))
        for i in range(30)
    ]


@pytest.mark.parametrize("radius", range(9))
def test_bit_sliced_search_matches_brute_force_hamming_distance(radius):
    values = np.array(fingerprint_cluster(radius, 300, 63), np.int64).view(np.uint64)
    ends = np.where(np.arange(len(values)) < 70, 70, len(values))
    actual = [
        pair for a, b in find_close_pairs(values, ends, radius) for pair in zip(a, b)
    ]
    pairs = [(i, j) for i in range(len(values)) for j in range(i + 1, ends[i])]
    expected = [
        (i, j) for i, j in pairs if (values[i] ^ values[j]).bit_count() <= radius
    ]
    assert sorted(actual) == expected


def test_near_duplicate_groups_match_brute_force(
    spark, documents, folder_with, sample_documents
):
    rows = [*sample_documents, *edge_case_documents(), *near_duplicate_documents()]
    fingerprints = [brute_force.simhash(text) for _, text in rows]
    expected = []
    for group in groups_within(fingerprints, 3):
        members = [
            (doc_id, fp) for (doc_id, _), fp in zip(rows, fingerprints) if fp in group
        ]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected += [(doc_id, f"{fp:016x}", min_doc_id) for doc_id, fp in members]
    report = queries.near_duplicate_report(spark, folder_with(documents(rows)))
    assert_same_rows(report, expected)


def test_splitting_oversized_buckets_preserves_components(table, group_sizes):
    sizes = group_sizes(simhash)
    values = fingerprint_cluster(1, 500, 26) + fingerprint_cluster(2, 100, 63)
    fingerprints = table("fingerprint long", [(value,) for value in values])
    components = connected_components(
        simhash.link_fingerprints(fingerprints, bucket_size=16)
    )
    groups = groups_within(values, 3)
    assert_same_rows(
        components, [(node, min(g)) for g in groups for node in g if node != min(g)]
    )
    assert max(sizes) <= 16


def test_connected_components_labels_chains_and_hubs_with_min_node(table):
    chain = random.Random(3).sample(range(300), 300)
    hub_edges = [(2000, node) for node in range(1000, 1200)]
    edges = [*zip(chain, chain[1:]), *hub_edges, (7000, 7000)]
    components = connected_components(table("a long, b long", edges))
    expected_hub_rows = [(node, 1000) for node in [*range(1001, 1200), 2000]]
    assert_same_rows(
        components, [*((node, 0) for node in range(1, 300)), *expected_hub_rows]
    )


def test_deduplication_keeps_one_row_per_group(documents):
    text = generate_text(1, 50)
    other_text = generate_text(2, 50)
    rows = [
        (None, text),
        (5, text),
        (5, text),
        (9, text),
        (5, other_text),
        (3, None),
        (4, " "),
    ]
    docs = documents(
        [
            *rows,
            *near_duplicate_documents()[:1],
            (2100, near_duplicate_documents()[0][1] + " more"),
        ]
    )
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    expected = [(5, text), (5, other_text), (3, None), near_duplicate_documents()[0]]
    assert_same_rows(deduplicated.select("doc_id", "text"), expected)
