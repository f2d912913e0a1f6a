"""Tokenization parity tests against the tokenizers library, and token store round-trip tests."""

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tollbook.llm.queries import TOKENIZER_FILE, stored_tokens
from tollbook.llm.token_store import StorageLayout, read_tokens, write_tokens
from tollbook.llm.tokenization import load_encoder

# Fragments that get special handling during normalization, case conversion or splitting.
EDGE_CASE_FRAGMENTS = [
    *"aJÉßΣİ×÷ª1 .,!)'\n\t\x1c\0 ̸́̌中😀",
    "'s",
    "'LL",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def encode(spark):
    return load_encoder(spark, TOKENIZER_FILE, end_id=1)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_cached_word_encoding_matches_full_text_encoding(encode, plain_ids, texts):
    ids, offsets = encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        plain_ids(text) for text in texts
    ]


def test_whitespace_preserving_tokenizer_encodes_full_texts(spark):
    text = "Two  spaces, And\ncase."
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    expected = (
        Tokenizer.from_file(tokenizer_path).encode(text, add_special_tokens=False).ids
    )
    assert load_encoder(spark, tokenizer_path, end_id=7)(
        pa.array([text, ""])
    ).ids.tolist() == [*expected, 7, 7]


@pytest.mark.usefixtures("as_on_a_cluster", "losing_shuffle_output")
def test_sample_corpus_offsets_and_checksums_match_reference(
    spark, sample_dir, sample_texts, plain_ids
):
    expected, start = [], 0
    for doc_id, text in sorted(sample_texts.items()):
        ids = plain_ids(text)
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert sorted(stored_tokens(spark, sample_dir).collect()) == expected


@pytest.mark.usefixtures("as_on_a_cluster")
def test_edge_case_rows_round_trip_in_order_across_files(
    spark, tmp_path, encode, plain_ids
):
    rows = [
        *make_edge_case_rows(),
        (-5, generate_text(1, 100_000)),
        *((n, generate_text(n, 20)) for n in range(60, 0, -1)),
    ]
    write_tokens(documents(spark, rows), encode, str(tmp_path))
    stored = read_tokens(spark, str(tmp_path)).orderBy("start").collect()
    assert sorted(str((row.doc_id, row.ids)) for row in stored) == sorted(
        str((n, plain_ids(text))) for n, text in rows
    )
    assert [row.doc_id for row in stored] == [
        None,
        None,
        *sorted(n for n, _ in rows if n is not None),
    ]
    assert [row.start + row.n_tokens for row in stored] == np.cumsum(
        [len(row.ids) for row in stored]
    ).tolist()
    assert len(list(tmp_path.glob("documents/*.parquet"))) > 1


@pytest.mark.parametrize(
    "encoding, stored_as",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_parquet_files_use_requested_layout(
    spark, tmp_path, encode, plain_ids, encoding, stored_as
):
    docs = documents(spark, [(n, generate_text(n, 300)) for n in range(400)])
    write_tokens(
        docs,
        encode,
        str(tmp_path),
        StorageLayout(encoding, row_group_bytes=32_000, page_bytes=4_000),
    )
    metadata = pq.read_metadata(
        max(Path(tmp_path).glob("documents/*.parquet"), key=os.path.getsize)
    )
    doc_id_column = metadata.row_group(0).column(0)
    ids_column = metadata.row_group(0).column(4)
    assert (
        stored_as in ids_column.encodings
        and metadata.num_row_groups > 1
        and ids_column.total_compressed_size < 48_000
    )
    assert doc_id_column.has_column_index and ids_column.has_offset_index
    assert read_tokens(spark, str(tmp_path)).filter(
        "doc_id = 333"
    ).first().ids == plain_ids(generate_text(333, 300))


def test_metadata_query_pushes_down_filter_and_prunes_token_column(
    spark, tmp_path, encode, capsys
):
    write_tokens(documents(spark, [(1, "one"), (2, "two")]), encode, str(tmp_path))
    read_tokens(spark, str(tmp_path)).filter("doc_id = 2").select(
        "start", "n_tokens"
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(doc_id,2)" in plan and "ids:" not in plan


def test_empty_store_is_readable_and_not_overwritten(spark, tmp_path, encode):
    write_tokens(documents(spark, []), encode, str(tmp_path))
    assert read_tokens(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(documents(spark, []), encode, str(tmp_path))
