import random
import re
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from staycast.llm import components, pigeonhole, queries, simhash
from staycast.sources.files import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_passed_through,
    make_documents_df,
    generate_text,
)


def brute_force_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1)) if words]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return sum(1 << bit for bit in bits)


def find_near_duplicate_pairs(fingerprints, max_distance):
    pairs = combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def label_connected_components(nodes, edges):
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    return {node: min(group) for node, group in groups.items()}


def brute_force_groups(rows):
    fingerprints = [brute_force_fingerprint(text) for _, text in rows]
    roots = label_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 2)
    )
    members = [(doc_id, fp, roots[fp]) for (doc_id, _), fp in zip(rows, fingerprints)]

    def get_min_doc_id(group):
        return min(
            (
                doc_id
                for doc_id, _, root in members
                if root == group and doc_id is not None
            ),
            default=None,
        )

    return Counter((doc_id, fp, get_min_doc_id(group)) for doc_id, fp, group in members)


def generate_clustered_fingerprints():
    """Generate near-duplicate chains, a dense cluster varying in 11 bits, and unrelated values."""
    rng = random.Random(7)
    fingerprints = [rng.getrandbits(64) for _ in range(150)]
    for _ in range(350):
        flipped_bits = rng.sample(range(64), rng.randint(1, 4))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    cluster_mask = sum(1 << bit for bit in range(3, 64, 6))
    fingerprints += [
        fingerprints[0] ^ rng.getrandbits(64) & cluster_mask for _ in range(60)
    ]
    return np.unique(np.array(fingerprints, np.uint64).view(np.int64)).tolist()


@pytest.mark.parametrize(
    "max_distance, n_partitions, max_bucket",
    [
        (2, None, 128),
        (2, None, 2),
        (2, 2, 3),
        (3, None, 3),
        (1, 1, 128),
        (0, None, 128),
    ],
)
def test_hamming_edges_yield_same_components_as_brute_force(
    spark, monkeypatch, max_distance, n_partitions, max_bucket
):
    monkeypatch.setattr(pigeonhole, "MAX_BUCKET", max_bucket)
    fingerprints = generate_clustered_fingerprints()
    fingerprints_df = create_small_dataframe(
        spark, zip(fingerprints), {"fingerprint": "long"}
    )
    actual = pigeonhole.find_hamming_edges(
        fingerprints_df, max_distance, n_partitions
    ).collect()
    expected = find_near_duplicate_pairs(fingerprints, max_distance)
    assert set(map(frozenset, actual)) <= set(map(frozenset, expected))
    assert label_connected_components(
        fingerprints, actual
    ) == label_connected_components(fingerprints, expected)


def test_threshold_allocation_minimizes_cost_with_full_recall():
    costs = list(np.random.default_rng(1).random((3, 50, 5)).cumsum(axis=2))
    candidates = [
        allocation
        for allocation in product(range(-1, 4), repeat=3)
        if sum(allocation) == 3 - 3 + 1
    ]
    for row, thresholds in enumerate(pigeonhole.allocate_thresholds(costs).tolist()):
        total_costs = {
            c: sum(cost[row, t + 1] for cost, t in zip(costs, c)) for c in candidates
        }
        assert tuple(thresholds) == min(total_costs, key=total_costs.get)


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(2)
    latent_bits = rng.integers(0, 2, (2_000, 2))
    bits = latent_bits[:, np.arange(64) % 2] ^ (rng.random((2_000, 64)) < 0.2)
    groups = pigeonhole.group_correlated_bits(bits.T @ bits / 2_000, 2)
    assert sorted(map(sorted, groups)) == [list(range(0, 64, 2)), list(range(1, 64, 2))]


def test_larger_tables_use_fewer_bit_partitions():
    assert [pigeonhole.choose_partition_count(n, 2) for n in (10**5, 10**10)] == [3, 2]


def test_connected_components_on_path_and_star_graphs(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_AT_ONCE", 20)
    nodes = random.Random(3).sample(range(-5_000, 5_000), 400)
    edges = [
        *zip(nodes[:100], nodes[1:100]),
        *((nodes[100], node) for node in nodes[100:]),
    ]
    roots_df = components.connected_components(
        create_small_dataframe(spark, edges * 2, {"x": "long", "y": "long"})
    )
    expected = label_connected_components(nodes, edges).items()
    assert sorted(roots_df.collect()) == sorted(
        pair for pair in expected if pair[0] != pair[1]
    )


def test_groups_match_brute_force_for_edge_cases_and_near_duplicates(spark):
    base_text = generate_text(9, 300)
    rows = EDGE_CASE_ROWS + [
        (1_000 + n, f"{base_text} extra{n // 2}") for n in range(150)
    ]
    result = simhash.near_duplicate_groups(make_documents_df(spark, rows)).collect()
    actual = Counter((doc_id, fp % 2**64, group_id) for doc_id, fp, group_id in result)
    assert actual == brute_force_groups(rows)


def test_deduplication_keeps_one_row_per_group(odd_docs):
    deduplicated_df = simhash.drop_near_duplicates(odd_docs)
    rows = deduplicated_df.collect()
    duplicates = [(1, ""), (2, " "), (3, "\n\n"), (None, None), EDGE_CASE_ROWS[15]]
    duplicates += [(None, generate_text(3, 30)), (101, generate_text(8, 30))]
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        EDGE_CASE_ROWS
    ) - Counter(duplicates)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert_passed_through(rows)


def test_deduplication_handles_empty_input(no_docs):
    assert simhash.drop_near_duplicates(no_docs).collect() == []


def test_query_matches_brute_force(spark, small):
    rows = (
        queries.read_documents(spark, small.folder).select("doc_id", "text").collect()
    )
    expected = [
        (doc_id, f"{fp:016x}", group_id)
        for doc_id, fp, group_id in brute_force_groups(rows)
    ]
    assert sorted(queries.simhash_groups(spark, small.folder).collect()) == sorted(
        expected
    )
