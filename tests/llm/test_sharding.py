"""Test weighted shard assignment, contiguous slots and minimal data movement on rebalancing."""

import math
import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
import xxhash

from halfwave.llm import queries
from halfwave.llm.sharding import (
    Rack,
    Region,
    Shard,
    assign_shards,
    build_balanced_tree,
    shard_of,
    write_shards,
)
from tests.llm.corpus import documents, make_edge_case_rows, get_physical_plan
from tests.support import assert_rows_equal, read_records

EAST = Region("east", [Rack("a", [Shard(0), Shard(1, 3)]), Rack("b", [Shard(2)], 2)])
WEST = Region("west", [Rack("a", [Shard(3), Shard(4)])], weight=2)
N_KEYS = 40_000


def count_shard_moves(spark, before, after):
    assignments_df = spark.range(N_KEYS).select(
        shard_of("id", before), shard_of("id", after)
    )
    return Counter(
        map(
            tuple,
            assignments_df.toDF("before", "after").filter("before <> after").collect(),
        )
    )


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def reference_assign_shard(key, tree):
    def rendezvous_score(level, child):
        name = (
            child.name.encode()
            if level != "shard"
            else child.name.to_bytes(4, "little")
        )
        digest = 42
        for part in (level.encode(), name, key.to_bytes(8, "little", signed=True)):
            digest = xxhash.xxh64_intdigest(part, digest)
        return -math.log(((digest >> 12) + 0.5) / 2**52) / child.weight

    region = min(tree, key=lambda child: rendezvous_score("region", child))
    rack = min(region.racks, key=lambda child: rendezvous_score("rack", child))
    return min(rack.shards, key=lambda child: rendezvous_score("shard", child)).name


@pytest.mark.parametrize(
    "tree", [[EAST, WEST], build_balanced_tree(24)], ids=["weighted", "even"]
)
def test_shard_assignment_matches_reference(spark, tree):
    actual_df = spark.range(-1000, 1000).select("id", shard_of("id", tree))
    assert_rows_equal(
        actual_df,
        [(key, reference_assign_shard(key, tree)) for key in range(-1000, 1000)],
    )


def test_key_distribution_matches_hierarchical_weights(spark):
    assignments_df = spark.range(N_KEYS).select(
        shard_of("id", [EAST, WEST]).alias("shard")
    )
    fractions = [
        row[1] / N_KEYS
        for row in sorted(assignments_df.groupBy("shard").count().collect())
    ]
    assert fractions == pytest.approx([1 / 36, 3 / 36, 2 / 9, 1 / 3, 1 / 3], abs=0.008)


def test_adding_shard_only_moves_keys_from_same_rack_to_new_shard(spark):
    moves = count_shard_moves(spark, build_balanced_tree(24), build_balanced_tree(25))
    assert set(moves) == {(shard, 24) for shard in range(0, 24, 4)}
    assert moves.total() / N_KEYS == pytest.approx(1 / 28, abs=0.004)


def test_increasing_rack_weight_only_moves_keys_within_region(spark):
    reweighted_east = replace(
        EAST, racks=[EAST.racks[0], replace(EAST.racks[1], weight=5)]
    )
    assert set(count_shard_moves(spark, [EAST, WEST], [reweighted_east, WEST])) == {
        (0, 2),
        (1, 2),
    }


@pytest.mark.parametrize(
    "tree",
    [[], [EAST, EAST], [replace(EAST, weight=0)], [EAST, replace(EAST, name="copy")]],
)
def test_rejects_invalid_trees(spark, tree):
    with pytest.raises(ValueError):
        shard_of("id", tree)


def test_sharding_preserves_edge_case_rows_and_is_independent_of_partition_count(
    spark, configure, tmp_path
):
    rows = make_edge_case_rows() + [(doc_id, "copy") for doc_id in range(1000, 1500)]
    docs_df = documents(spark, rows, "shard SLOT stretch first_slot key count")
    stored_df = write_shards(docs_df, [EAST, WEST], str(tmp_path / "shards"))
    assert len(list(tmp_path.glob("shards/shard=*"))) == 5
    assert_contiguous_slots(stored_df.collect())
    assert_rows_equal(
        stored_df.select("doc_id", "text", "stretch"), [(*r[:2], "extra") for r in rows]
    )

    configure("spark.sql.shuffle.partitions", "23")
    columns = "doc_id", "text", "shard", "slot"
    assert_rows_equal(
        assign_shards(docs_df, [EAST, WEST]).select(*columns),
        stored_df.select(*columns),
    )


def test_documents_are_shuffled_once(spark, small_dir):
    sharded_df = assign_shards(
        spark.read.parquet(f"{small_dir}/documents.parquet"), build_balanced_tree(24)
    )
    assert get_physical_plan(sharded_df).count("Exchange hashpartitioning") == 1


def test_sharded_documents_query_returns_each_document_once(spark, small_dir):
    result = queries.sharded_documents(spark, small_dir).collect()
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_records(small_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "key")
        for doc_id, text in texts.items()
    ]
    assert_rows_equal([row[:4] for row in result], expected)
    assert_contiguous_slots(result)
    assert all(
        0 <= row.shard < 24 and row.grown_shard in (row.shard, 24) for row in result
    )
