"""Test pair-index BPE against a per-word reference and the ``tokenizers`` library."""

import json
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from halfwave.llm import bpe, queries
from halfwave.llm.pair_index import MergeRules, apply_merges
from halfwave.llm.pieces import tokenizer_path
from tests.llm.corpus import documents, make_edge_case_rows, get_physical_plan, sha256
from tests.support import assert_rows_equal, read_records

MERGE_RULES = [
    (0, 0, 3),
    (0, 1, 4),
    (3, 3, 5),
    (4, 4, 6),
    (1, 2, 7),
    (3, 0, 8),
    (6, 4, 9),
    (2, 5, 10),
]


def reference_bpe_merge(word):
    """Repeatedly merge the leftmost lowest-rank pair until no rule applies."""
    for left, right, merged in MERGE_RULES:
        for i in range(len(word) - 1):
            if word[i : i + 2] == [left, right]:
                return reference_bpe_merge([*word[:i], merged, *word[i + 2 :]])
    return word


def round_trip(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from([0, 0, 0, 1, 1, 2]), max_size=20), max_size=5))
def test_pair_index_matches_per_word_reference(words):
    lengths = np.array([len(word) for word in words], int)
    symbols, lengths = apply_merges(
        np.array(sum(words, []), int), lengths, MergeRules(MERGE_RULES)
    )
    expected = [reference_bpe_merge(word) for word in words]
    assert (symbols.tolist(), lengths.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_rejects_out_of_order_merge_rules():
    with pytest.raises(ValueError, match="exist already"):
        MergeRules([(2, 0, 3), (0, 1, 2)])


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def test_round_trip_matches_tokenizers_on_edge_cases_and_unicode(spark, name):
    code_points = [
        *range(1, 0x3100),
        *range(0x3100, 0xD800, 41),
        *range(0xE000, 0x32000, 13),
    ]
    rows = [
        *make_edge_case_rows(),
        (200, "".join(map(chr, code_points))),
        (201, " a".join(map(chr, code_points))),
    ]
    path = tokenizer_path(name)
    df = documents(spark, rows, "IDS decoded a.b both")
    tokenizer = Tokenizer.from_file(path)
    expected = [(row[0], *round_trip(tokenizer, row[1]), "extra") for row in rows]
    for result in (bpe.decode(bpe.encode(df, path), path), bpe.round_trip(df, path)):
        assert_rows_equal(result.select("doc_id", "ids", "decoded", "`a.b`"), expected)


def test_decode_skips_null_and_unknown_ids(spark):
    df = spark.createDataFrame(
        [(None,), ([],), ([0, None, -1, 10**6, 1],)], "ids array<int>"
    )
    decoded_df = bpe.decode(df.coalesce(1), tokenizer_path(queries.WORD_TOKENIZER))
    assert [row.decoded for row in decoded_df.collect()] == ["", "", '! "']


def test_rejects_unsupported_tokenizer(spark, tmp_path):
    config = json.loads(Path(tokenizer_path(queries.BYTE_TOKENIZER)).read_text())
    (tmp_path / "other.json").write_text(json.dumps(config | {"pre_tokenizer": None}))
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(documents(spark, []), str(tmp_path / "other.json"))


def test_query_matches_tokenizers_without_shuffle(spark, small_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.WORD_TOKENIZER))
    expected = []
    for row in read_records(small_dir, "documents"):
        ids, text = round_trip(tokenizer, row["text"])
        expected.append(
            (row["doc_id"], len(ids), sha256(" ".join(map(str, ids))), sha256(text))
        )
    result = queries.bpe_round_trip(spark, small_dir)
    assert (
        "Exchange" not in get_physical_plan(result)
        and get_physical_plan(result).count("bpe_round_trip") == 1
    )
    assert_rows_equal(result, expected)
