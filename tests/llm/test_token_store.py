"""Test the token store's parity with the reference tokenizer, ordering and selective reads."""

import json
import zlib
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from halfwave.llm import pieces, queries
from halfwave.llm.pieces import PieceEncoder, tokenizer_path
from halfwave.llm.token_store import StorageLayout, write_token_store
from halfwave.llm.tokenizing import build_encoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    get_physical_plan,
    prose,
)
from tests.support import assert_rows_equal, read_records

TOKENIZER_FILE = tokenizer_path(queries.BYTE_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_FILE)
ENCODER = build_encoder(Path(TOKENIZER_FILE).read_text())
ROWS = make_edge_case_rows() + [(1000 + i, prose(i, 200)) for i in range(300)]


def library_ids(text, tokenizer=REFERENCE_TOKENIZER):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs_df = documents(session, ROWS, "ids part offset start n_tokens")
    layout = StorageLayout(row_group_bytes=16 << 10, page_bytes=2 << 10, page_rows=4)
    return write_token_store(
        docs_df, str(tmp_path_factory.mktemp("store")), TOKENIZER_FILE, 7, layout
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text(" \n\t\u00a0\u2003\u3000\x1c'sa.,!1é€<|>") | st.text(), max_size=4)
)
def test_piece_encoder_matches_reference_tokenizer(texts):
    assert ENCODER(pa.array(texts, pa.string())).to_pylist() == list(
        map(library_ids, texts)
    )


def test_piece_encoder_matches_reference_on_unicode_characters():
    assert isinstance(ENCODER, PieceEncoder)
    texts = [f"a {char} the{char}re {char * 3} b" for char in map(chr, range(0x600))]
    assert ENCODER(pa.array(texts)).to_pylist() == list(map(library_ids, texts))


def test_bpe_merges_do_not_cross_word_boundaries():
    config = json.loads(Path(TOKENIZER_FILE).read_text()) | {"added_tokens": []}
    config["model"] |= {"vocab": {"a": 0, "Ġ": 1, "aĠ": 2}, "merges": ["a Ġ"]}
    assert build_encoder(json.dumps(config))(pa.array([" a aa"])).to_pylist() == [
        [1, 0, 1, 0, 0]
    ]


def test_piece_encoder_matches_reference_at_line_starts():
    texts = [
        f"a.\n{char} b.\nThe{char} c.\n\n{char}" for char in map(chr, range(0x600))
    ]
    assert ENCODER(pa.array(texts)).to_pylist() == list(map(library_ids, texts))


@pytest.mark.parametrize("merge", ["a .", ". Ċ", "Ċ a"])
def test_bpe_merges_do_not_cross_line_boundaries(merge):
    config = json.loads(Path(TOKENIZER_FILE).read_text()) | {"added_tokens": []}
    vocabulary = {"a": 0, "Ġ": 1, ".": 2, "Ċ": 3, merge.replace(" ", ""): 4}
    config["model"] |= {"vocab": vocabulary, "merges": [merge]}
    ids = build_encoder(json.dumps(config))(pa.array([" a.\na"]))
    assert ids.to_pylist() == [[1, 0, 2, 3, 0]]


def test_normalizing_tokenizer_encodes_full_texts():
    tokenizer_json = Path(tokenizer_path(queries.WORD_TOKENIZER)).read_text()
    tokenizer = Tokenizer.from_str(tokenizer_json)
    expected = [library_ids(text, tokenizer) for text in EDGE_CASE_TEXTS]
    assert (
        build_encoder(tokenizer_json)(pa.array(EDGE_CASE_TEXTS)).to_pylist() == expected
    )


def test_piece_encodings_are_cached_up_to_size_limit(monkeypatch):
    monkeypatch.setattr(pieces, "_MAX_KNOWN_BYTES", 100)
    calls = []

    def encode_as_lengths(uncached_pieces):
        calls.append(uncached_pieces)
        return pa.array(
            [[len(piece)] for piece in uncached_pieces], pa.list_(pa.int32())
        )

    encoder = PieceEncoder(encode_as_lengths)
    texts = ["a bb bb.", "a bb ccc", "d e f g", "a bb ccc g"]
    results = [encoder(pa.array([text]))[0].as_py() for text in texts]
    assert results == [[1, 3, 3, 1], [1, 3, 4], [1, 2, 2, 2], [1, 3, 4, 2]]
    assert calls == [["a", " bb", "."], [" ccc"], ["d", " e", " f", " g"], [" g"]]


def test_stores_all_rows_in_order_with_contiguous_offsets(store):
    stored_rows = store.documents().orderBy("start").collect()
    expected = [(row[0], library_ids(row[1]) + [7]) for row in ROWS]
    assert_rows_equal([(row.doc_id, row.ids) for row in stored_rows], expected)
    doc_ids = [row.doc_id for row in stored_rows]
    assert doc_ids[:2] == [None, None] and doc_ids[2:] == sorted(doc_ids[2:])
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(len(row.ids) for row in stored_rows),
    ][:-1]
    assert store.parts().count() > 1


def test_token_range_returns_slice_of_token_stream(store):
    token_stream = list(
        chain(*(row.ids for row in store.documents().orderBy("start").collect()))
    )
    for start, stop in [
        (3, 700),
        (len(token_stream) - 40_000, len(token_stream) + 9),
        (10**9, 10**9 + 1),
    ]:
        rows = sorted(
            store.token_range(start, stop).collect(), key=lambda row: row.start
        )
        assert list(chain(*(row.ids for row in rows))) == token_stream[start:stop]


def test_reads_use_column_pruning_and_predicate_pushdown(store):
    plan = get_physical_plan(store.documents().filter("doc_id = 1005").drop("ids"))
    assert "EqualTo(doc_id,1005)" in plan and "ids:array" not in plan


def test_files_have_small_row_groups_dictionary_encoding_and_page_indexes(store):
    footers = [
        pq.read_metadata(file) for file in Path(store.path).glob("tokens/*.parquet")
    ]
    assert max(footer.num_row_groups for footer in footers) > 1
    doc_id_chunk, _, _, ids_chunk, _ = map(footers[0].row_group(0).column, range(5))
    assert "RLE_DICTIONARY" in ids_chunk.encodings and ids_chunk.has_offset_index
    assert (
        "DELTA_BINARY_PACKED" in doc_id_chunk.encodings
        and doc_id_chunk.has_column_index
    )


def test_write_supports_delta_encoding_and_rejects_overwrite(spark, tmp_path):
    docs_df = documents(spark, [(1, "some text")])
    store = write_token_store(
        docs_df, str(tmp_path), TOKENIZER_FILE, 0, StorageLayout("delta")
    )
    assert store.documents().first().ids == library_ids("some text") + [0]
    footer = pq.read_metadata(max(tmp_path.glob("tokens/*.parquet")))
    assert "DELTA_BINARY_PACKED" in footer.row_group(0).column(3).encodings
    with pytest.raises(FileExistsError):
        write_token_store(docs_df, str(tmp_path), TOKENIZER_FILE, 0)


def test_stored_token_ids_query_matches_reference_tokenizer(spark, small_dir):
    expected, offset = [], 0
    for row in sorted(
        read_records(small_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array(library_ids(row["text"]) + [0], "<u4")
        expected.append((row["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert_rows_equal(queries.stored_token_ids(spark, small_dir), expected)
