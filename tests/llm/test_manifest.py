"""Tests that logs and proofs match Merkle trees built level by level in plain Python."""

from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from halfwave.llm import queries
from halfwave.llm.manifest import Manifest, write_manifest
from halfwave.llm.numbering import add_group_row_number, store_sorted
from halfwave.llm.postorder_log import TreeShape, append_nodes, write_log
from tests.llm.corpus import documents, make_edge_case_rows, sha256
from tests.support import assert_rows_equal, make_df, read_records


def compute_leaf_hash(doc_id, text=None, lang=None, source=None, n_chars=None):
    fields = doc_id, source, lang, n_chars, text
    return sha256(
        "".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in fields)
    )


def build_merkle_levels(leaves, fan_out=3):
    levels = [leaves]
    while len(children := levels[-1]) > 1:
        starts = range(0, len(children), fan_out)
        levels.append([sha256("".join(children[i : i + fan_out])) for i in starts])
    return levels


def traverse_postorder(levels, fan_out, index=0):
    *lower_levels, top_level = levels
    children = range(index * fan_out, (index + 1) * fan_out) if lower_levels else ()
    existing = (child for child in children if child < len(lower_levels[-1]))
    return [
        *(
            node
            for child in existing
            for node in traverse_postorder(lower_levels, fan_out, child)
        ),
        top_level[index],
    ]


def build_merkle_proof(levels, index):
    steps = []
    for level in levels[:-1]:
        first_sibling = index - index % 3
        steps.append((level[first_sibling:index], level[index + 1 : first_sibling + 3]))
        index //= 3
    return steps


def expected_proofs(rows):
    """Return the expected (doc_id, source, leaf, subroot, root, proof) for each row."""

    def sort_key(entry):
        source, doc_id, leaf = entry
        return (
            source is not None,
            (source or "").encode(),
            doc_id is not None,
            doc_id or 0,
            leaf,
        )

    entries = sorted(
        (((*row, None, None)[3], row[0], compute_leaf_hash(*row)) for row in rows),
        key=sort_key,
    )
    groups = [list(group) for _, group in groupby(entries, lambda entry: entry[0])]
    trees = [build_merkle_levels([leaf for _, _, leaf in group]) for group in groups]
    top_tree = build_merkle_levels([tree[-1][0] for tree in trees])
    return [
        (
            doc_id,
            source,
            leaf,
            tree[-1][0],
            top_tree[-1][0],
            build_merkle_proof(tree, leaf_index)
            + build_merkle_proof(top_tree, tree_index),
        )
        for tree_index, (group, tree) in enumerate(zip(groups, trees))
        for leaf_index, (source, doc_id, leaf) in enumerate(group)
    ]


def collect_proof_rows(proofs_df):
    rows = proofs_df.select(
        "doc_id", "source", "leaf", "subroot", "root", "proof"
    ).collect()
    return [(*row[:-1], list(map(tuple, row.proof))) for row in rows]


@pytest.fixture(scope="module")
def odd_corpus():
    sources = ["", "Z", "é", "￿", "😀", *"abcdef"]
    hot_key_rows = [(1000 - i, "line\nbreak", "en", "hot", i) for i in range(83)]
    return (
        make_edge_case_rows()
        + hot_key_rows
        + [(7, "-", "-", source) for source in sources]
    )


@pytest.fixture(scope="module")
def manifest(spark, odd_corpus, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("manifests") / "odd")
    docs_df = documents(spark, odd_corpus, "leaf tree index place part turn root")
    write_manifest(docs_df, path, shape=TreeShape(builder_levels=2))
    return Manifest(spark, path)


@pytest.mark.parametrize(
    "shape", [TreeShape(3, 2), TreeShape(2, 3), TreeShape(4, 5)], ids=str
)
def test_write_log_stores_each_tree_in_postorder(spark, tmp_path, shape):
    leaves_by_tree = {
        n: [sha256(f"{n} {i}") for i in range(n)] for n in (*range(1, 30), 81, 82, 100)
    }
    rows = [
        (n, n, i, leaf)
        for n, leaves in leaves_by_tree.items()
        for i, leaf in enumerate(leaves)
    ]
    leaves_df = make_df(
        spark, "tree bigint, n_leaves bigint, index bigint, digest string", rows
    )
    expected = [
        (n, position, node)
        for n, leaves in leaves_by_tree.items()
        for position, node in enumerate(
            traverse_postorder(
                build_merkle_levels(leaves, shape.fan_out), shape.fan_out
            )
        )
    ]
    assert_rows_equal(write_log(leaves_df, str(tmp_path), shape).nodes(), expected)


def test_adding_leaves_to_full_tree_only_appends_to_log():
    leaves = [sha256(str(i)) for i in range(20)]
    full_tree_log = list(append_nodes(leaves[:9], 2, 3))
    assert list(append_nodes(leaves, 3, 3))[: len(full_tree_log)] == full_tree_log


def test_each_edge_case_row_has_leaf_and_proof(manifest, odd_corpus):
    expected = expected_proofs(odd_corpus)
    assert manifest.root == expected[0][4]
    assert_rows_equal(collect_proof_rows(manifest.proofs()), expected)


def test_verify_flags_changed_and_unlisted_rows(spark, manifest, odd_corpus):
    unchanged = [row for row in odd_corpus if row[0] not in (0, 1, 3, 998, 999, 1000)]
    changed = [
        (0, "", None, "odd"),
        (1, None, None, "odd"),
        (999, "linebreak", "en", "hot", 1),
        (1000, "line\nbreak", "en", "hot", 1),
    ]
    extra_duplicate = next(row for row in odd_corpus if row[0] == 101)
    unlisted = [(3, "one", None, "elsewhere"), (5000, "new"), extra_duplicate]
    copy_df = documents(
        spark, unchanged + changed + unlisted, "key claimed verified proof block"
    )
    result_df = manifest.verify(copy_df).select(
        "doc_id", "verified", col("folded_root").isNotNull()
    )
    outcomes = (unchanged, True, True), (changed, False, True), (unlisted, False, False)
    assert_rows_equal(
        result_df, [(row[0], *outcome) for rows, *outcome in outcomes for row in rows]
    )


def test_single_leaf_is_root_and_manifest_rejects_overwrite(spark, tmp_path):
    docs_df = documents(spark, [(1, "text")])
    path = str(tmp_path / "manifest")
    leaf = compute_leaf_hash(1, "text")
    verified_df = write_manifest(docs_df, path).verify(docs_df)
    assert collect_proof_rows(verified_df) == [(1, None, leaf, leaf, leaf, [])]
    with pytest.raises(FileExistsError):
        write_manifest(docs_df, path)


def test_row_numbering_spreads_skewed_group_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = spark.range(3000).select(
        when(col("id") % 10 == 0, col("id") % 4).alias("group")
    )
    numbered_df = add_group_row_number(
        store_sorted(skewed_df, "group"), "number", "group"
    )
    group_sizes = {None: 2700, 0: 150, 2: 150}
    expected = [(group, i) for group, size in group_sizes.items() for i in range(size)]
    assert_rows_equal(numbered_df.select("group", "number"), expected)
    assert numbered_df.groupBy("part").count().agg(F.max("count")).first()[0] < 600


def test_manifest_proofs_query_verifies_every_document(spark, sample_dir):
    rows = [tuple(row.values()) for row in read_records(sample_dir, "documents")]
    expected = [
        (doc_id, *digests, sha256("".join(sum(sum(proof, ()), []))), digests[-1], True)
        for doc_id, _, *digests, proof in expected_proofs(rows)
    ]
    assert_rows_equal(queries.manifest_proofs(spark, sample_dir), expected)
