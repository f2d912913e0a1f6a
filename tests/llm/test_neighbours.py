"""Tests for the permutation index against brute-force nearest neighbour search."""

import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from tollbook.llm.neighbours import build_index, measure_recall, find_nearest_neighbours
from tollbook.llm.queries import embedding_neighbours, read_table


def table(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(2)
    )


def cosine_similarity_matrix(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T - 3 * np.eye(len(unit_vectors))


def recall(rows, scores, every):
    expected = {
        (query, vec_id)
        for query in range(0, len(scores), every)
        for vec_id in np.argsort(-scores[query])[:5]
    }
    assert len(rows) == len(expected)
    assert all(
        row.score == pytest.approx(scores[row.query_id, row.vec_id], abs=1e-12)
        for row in rows
    )
    return len(expected & {(row.query_id, row.vec_id) for row in rows}) / len(expected)


def test_recall_on_sample_embeddings(spark, large_dir):
    vectors = np.array(
        [
            row.embedding
            for row in read_table(spark, large_dir, "embeddings")
            .sort("vec_id")
            .collect()
        ]
    )
    assert (
        recall(
            embedding_neighbours(spark, large_dir).collect(),
            cosine_similarity_matrix(vectors),
            every=50,
        )
        >= 0.95
    )


def test_recall_across_segments_and_blocks_with_skewed_data(spark):
    vectors = np.random.default_rng(1).normal(size=(3000, 32))
    vectors[:1000] = vectors[0] + 0.1 * vectors[:1000]
    embeddings = table(spark, list(enumerate(vectors.tolist())))
    index = build_index(embeddings, segment_rows=1000)
    queries = embeddings.filter("vec_id % 20 = 0")
    recall_at_5 = recall(
        find_nearest_neighbours(index, queries, 5, block_rows=80).collect(),
        cosine_similarity_matrix(vectors),
        every=20,
    )
    assert index.n_segments == 3 and recall_at_5 >= 0.95
    assert measure_recall(index, queries, 5) == pytest.approx(recall_at_5)


def test_breaks_ties_by_lowest_id_and_excludes_invalid_rows(spark):
    valid = [
        (0, [1.0, 0.0]),
        (7, [2.0, 2.0]),
        (3, [1.0, 1.0]),
        (3, [1.0, 1.0]),
        (3, [-1.0, 0.0]),
        (5, [0.0, 1e300]),
    ]
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
        [1.0, 0.0, 0.0],
    ]
    embeddings = table(
        spark, [*valid, (None, [1.0, 0.0]), *enumerate(invalid, start=10)]
    )
    neighbours = (
        find_nearest_neighbours(build_index(embeddings), embeddings, 5)
        .orderBy("rank")
        .collect()
    )
    assert [(row.rank, row.vec_id) for row in neighbours if row.query_id == 0] == [
        (1, 3),
        (2, 7),
        (3, 5),
    ]
    assert {row.query_id for row in neighbours} == {0, 3, 5, 7}


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_empty_or_single_row_input_has_no_neighbours(spark, rows):
    assert (
        find_nearest_neighbours(
            build_index(table(spark, rows)), table(spark, rows), 5
        ).collect()
        == []
    )
