"""Tests for sequence packing using round trips and the lower bound on sequence count."""

import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tollbook.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from tollbook.llm.packing_plan import plan_sequences
from tollbook.llm.queries import TOKENIZER_FILE, packed_pieces
from tollbook.llm.tokenization import load_encoder


def get_planned_sequences(lengths, capacity):
    plan = plan_sequences(np.bincount(np.array(lengths, int), minlength=capacity + 1))
    return [
        sorted(pattern.elements()) for pattern, repeats in plan for _ in range(repeats)
    ]


def assert_contiguous_offsets(rows, capacity):
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity


@settings(deadline=None)
@given(st.lists(st.integers(1, 24), max_size=60))
def test_plan_assigns_each_piece_once_and_respects_capacity(lengths):
    sequences = get_planned_sequences(lengths, 24)
    assert sorted(sum(sequences, [])) == sorted(lengths) and all(
        sum(sequence) <= 24 for sequence in sequences
    )


def test_pairs_and_triples_fill_gaps_that_best_fit_would_leave():
    assert get_planned_sequences([5, 4, 4, 3, 2, 2], 10) == [[2, 3, 5], [2, 4, 4]]
    assert get_planned_sequences([55, 44, 15, 15, 15, 28, 28], 100) == [
        [15, 15, 15, 55],
        [28, 28, 44],
    ]


def test_falls_back_to_best_fit_when_no_exact_fit_exists():
    assert get_planned_sequences([6, 3, 2], 10) == [[3, 6], [2]]


def test_plan_size_is_bounded_for_large_piece_counts():
    plan = list(plan_sequences(np.array([0, *range(10**12, 10**12 + 64)])))
    assert len(plan) < 200


@pytest.mark.usefixtures("as_on_a_cluster", "losing_shuffle_output")
def test_sample_corpus_packs_into_minimum_number_of_sequences(
    spark, sample_dir, sample_texts, plain_ids
):
    expected = []
    for doc_id, text in sample_texts.items():
        ids = np.array(plain_ids(text), "<u4")
        for piece_index, start in enumerate(range(0, len(ids), 4096)):
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(ids[start:][:4096]),
                    zlib.crc32(ids[start:][:4096]),
                )
            )
    rows = packed_pieces(spark, sample_dir).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert len({row.sequence_id for row in rows}) == -(
        -sum(row.length for row in rows) // 4096
    )
    assert_contiguous_offsets(rows, 4096)


def test_sequences_preserve_all_tokens_of_edge_case_rows(spark, plain_ids):
    rows = [
        *make_edge_case_rows(),
        (1, generate_text(1, 3000)),
        (2, "a " * 63),
        (3, "a " * 64),
    ]
    packed = pack_pieces(
        tokenize_and_split(
            documents(spark, rows), load_encoder(spark, TOKENIZER_FILE, 1), 64
        ),
        64,
    )
    assert_contiguous_offsets(packed.collect(), 64)
    actual = Counter(
        (doc_id, tuple(ids))
        for row in assemble_sequences(packed).collect()
        for doc_id, ids in zip(
            row.doc_ids,
            np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:]),
            strict=True,
        )
    )
    encoded = [(doc_id, plain_ids(text)) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, tuple(ids[i : i + 64]))
        for doc_id, ids in encoded
        for i in range(0, len(ids), 64)
    )


def test_handles_skewed_lengths_invalid_lengths_and_empty_input(spark, as_on_a_cluster):
    rows = [
        *((doc_id, 0, 3) for doc_id in range(300)),
        (None, None, 1),
        (301, 0, None),
        (302, 0, 0),
        (303, 0, 11),
    ]
    pieces = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, piece int, length long")
    )
    packed = pack_pieces(pieces, 10).collect()
    assert {row.doc_id for row in packed if row.sequence_id is None} == {301, 302, 303}
    assert (
        len(packed) == len(rows)
        and len({row.sequence_id for row in packed}) == 101
        and packed[0].rank == "mine"
    )
    assert_contiguous_offsets(
        [row for row in packed if row.sequence_id is not None], 10
    )
    assert pack_pieces(pieces.limit(0), 10).collect() == []
