"""Test SimHash fingerprints and near-duplicate clusters against brute-force references."""

import random

import numpy as np
import pytest
import xxhash

from halfwave.llm import lookups, queries, simhash
from halfwave.llm.bk_tree import build_tree, search_tree
from halfwave.llm.components import connected_components
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    get_physical_plan,
    prose,
    split_words,
)
from tests.support import assert_rows_equal, make_df, read_records


def reference_simhash(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def brute_force_clusters(fingerprints, radius=2):
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    return find_connected_components(fingerprints, edges)


def make_clustered_fingerprints(n):
    """Generate chains of similar fingerprints, with a third differing only in the low 12 bits."""
    rng = random.Random(0)
    fingerprints = [rng.getrandbits(64) for _ in range(n // 6)] + rng.sample(
        range(4096), n // 3
    )
    while len(fingerprints) < n:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return np.array(list(set(fingerprints)), np.uint64)


@pytest.mark.parametrize("radius", [0, 2, 5, 64])
def test_bk_tree_radius_search_matches_brute_force(radius):
    probes = make_clustered_fingerprints(300)
    indexed = np.append(probes[::2], ~probes[0])
    levels = search_tree(indexed, build_tree(indexed), probes, radius)
    matches = sorted([probe, node] for level in levels for probe, node in zip(*level))
    assert (
        matches
        == np.argwhere(np.bitwise_count(probes[:, None] ^ indexed) <= radius).tolist()
    )


@pytest.mark.parametrize("radius, broadcast_limit", [(2, 10**6), (3, 0)])
def test_splitting_shards_preserves_connectivity(
    spark, monkeypatch, radius, broadcast_limit
):
    monkeypatch.setattr(simhash, "MAX_BROADCAST_NODES", broadcast_limit)
    monkeypatch.setattr(lookups, "MAX_BROADCAST_KEYS", broadcast_limit)
    fingerprints = make_clustered_fingerprints(600)
    nodes_df = make_df(
        spark,
        "id bigint, fingerprint bigint",
        enumerate(fingerprints.view(np.int64).tolist()),
    )
    edges_df = simhash.link_fingerprints(nodes_df, radius, tree_size=32).select(
        "high.id", "low.id"
    )
    expected = brute_force_clusters(dict(enumerate(fingerprints.tolist())), radius)
    assert find_connected_components(expected, edges_df.collect()) == expected


def test_connected_components_on_shuffled_path_cycle_and_star_graphs(spark):
    path_nodes = random.Random(0).sample(range(40), 40)
    cycle_edges = [(100 + i, 100 + (i + 1) % 9) for i in range(9)]
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *cycle_edges,
        *((999, leaf) for leaf in range(200, 500)),
    ]
    edges_df = make_df(
        spark, "high bigint, low bigint", [(max(edge), min(edge)) for edge in edges] * 2
    )
    labels = find_connected_components({node for edge in edges for node in edge}, edges)
    assert_rows_equal(
        connected_components(edges_df),
        [pair for pair in labels.items() if pair[0] != pair[1]],
    )


def test_assigns_cluster_to_every_edge_case_row(spark):
    rows = [*make_edge_case_rows(), (None, "ONE"), (50, "Two\n WORDS")]
    clusters_df = simhash.near_duplicate_classes(
        documents(spark, rows, "key root fingerprint id")
    )
    root_by_text = {None: 0, "": 0, rows[2][1]: 0, "ONE": 3, "Two\n WORDS": 4}
    expected = [
        (row[0], reference_simhash(row[1]), root_by_text.get(row[1], row[0]))
        for row in rows
    ]
    assert_rows_equal(
        [(doc_id, bits % 2**64, root) for doc_id, bits, root in clusters_df.collect()],
        expected,
    )


def test_keeps_one_row_per_cluster(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    text = prose("original", 5000)
    other_text = prose("other", 50)
    expected = [
        (2, f"{text} more"),
        (2, other_text),
        (7, None),
        (9, "again"),
        (None, "no id"),
    ]
    rows = [*expected, (3, text), (None, text), (8, ""), (9, "again"), (None, "no id")]
    result_df = simhash.drop_near_duplicates(documents(spark, rows, "key root id"))
    assert "Exchange" not in get_physical_plan(result_df).partition("SortMergeJoin")[0]
    assert_rows_equal(
        result_df.select("doc_id", "text", "key"), [(*row, "extra") for row in expected]
    )


def test_duplicate_rows_are_partially_aggregated_before_shuffle(spark):
    rows = [(1, prose("flood", 30))] * 3000 + [(2, prose("other", 30))]
    result_df = simhash.drop_near_duplicates(documents(spark, rows))
    downstream_plan, partial_agg, _ = get_physical_plan(result_df).partition(
        "partial_first(text"
    )
    assert partial_agg and downstream_plan.count("Exchange") == 1
    assert_rows_equal(result_df.select("doc_id", "text"), rows[-2:])


def test_near_duplicates_query_matches_brute_force(spark, small_dir):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in read_records(small_dir, "documents")
    }
    labels = brute_force_clusters(fingerprints)
    expected = [
        (doc_id, f"{bits:016x}", labels[doc_id])
        for doc_id, bits in fingerprints.items()
    ]
    assert len(set(labels.values())) < len(labels)
    assert_rows_equal(queries.near_duplicates(spark, small_dir), expected)
