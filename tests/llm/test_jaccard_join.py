"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.llm.plans import count_string_shuffles
from tollbook.llm.jaccard_join import (
    deduplicate_by_cluster,
    find_similar_pairs,
    cluster_near_duplicates,
)
from tollbook.llm.minhash import (
    SimilarityConfig,
    probability_above_threshold,
    prune_candidate_pairs,
    hash_shingles,
    compute_signatures,
)
from tollbook.llm.queries import near_duplicate_classes
from tollbook.session import materialize


def brute_force_similar_pairs(texts):
    tokenized = {doc_id: text.lower().split() for doc_id, text in texts.items()}
    shingles = {
        doc_id: {" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for doc_id, words in tokenized.items()
    }
    overlaps = (
        (a, b, len(shingles[a] & shingles[b]))
        for a, b in combinations(sorted(shingles), 2)
    )
    scored_pairs = (
        (a, b, overlap / (len(shingles[a]) + len(shingles[b]) - overlap))
        for a, b, overlap in overlaps
    )
    return [pair for pair in scored_pairs if pair[2] >= 0.8]


def brute_force_clusters(texts):
    clusters = {doc_id: {doc_id} for doc_id in texts}
    degrees = dict.fromkeys(texts, 0)
    for a, b, _ in brute_force_similar_pairs(texts):
        degrees[a], degrees[b], merged = (
            degrees[a] + 1,
            degrees[b] + 1,
            clusters[a] | clusters[b],
        )
        clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, min(clusters[doc_id]), degrees[doc_id]) for doc_id in sorted(texts)
    ]


def generate_text_variants(n_variants):
    """Generate edited variants of one text, with pairwise similarities both above and below the threshold."""
    rng, texts = random.Random(1), {}
    for doc_id in range(n_variants):
        words = generate_text(1, 150).split()
        for index in rng.sample(range(150), rng.randint(1, 4)):
            words[index] = f"edit{doc_id}"
        texts[doc_id] = " ".join(words)
    return texts


def test_sample_corpus_clusters_match_brute_force(spark, sample_dir, sample_texts):
    assert sorted(
        near_duplicate_classes(spark, sample_dir).collect()
    ) == brute_force_clusters(sample_texts)


def test_splitting_bucket_into_blocks_does_not_drop_or_duplicate_pairs(
    spark, as_on_a_cluster
):
    texts, small_block_config = generate_text_variants(120), SimilarityConfig(
        block_texts=16
    )
    pairs = find_similar_pairs(
        documents(spark, list(texts.items())), small_block_config
    )
    assert sorted(pairs.collect()) == brute_force_similar_pairs(texts)
    texts |= {doc_id: texts[doc_id % 3] for doc_id in range(200, 260)}
    clusters = cluster_near_duplicates(
        documents(spark, list(texts.items())), small_block_config
    )
    assert sorted(
        clusters.select("doc_id", "class_id", "n_links").collect()
    ) == brute_force_clusters(texts)


def test_threshold_is_inclusive_and_texts_are_not_truncated(spark):
    long_text = generate_text(2, 400_000)
    texts = [
        "a b c d e f g h i",
        "A b c d e f g h",
        "a b c d e f g",
        "Two words",
        "two  WORDS",
        long_text,
        long_text + " end",
    ]
    pairs = find_similar_pairs(
        documents(spark, [*enumerate(texts), (7, long_text[: len(long_text) // 2])])
    ).collect()
    assert sorted((a, b, round(jaccard, 3)) for a, b, jaccard in pairs) == [
        (0, 1, 0.8),
        (3, 4, 1.0),
        (5, 6, 1.0),
    ]


@pytest.mark.parametrize("session", ["spark", "as_on_a_cluster"])
def test_deduplication_keeps_one_unmodified_row_per_cluster(spark, request, session):
    request.getfixturevalue(session)
    duplicates = [
        (950, generate_text(904, 90) + " more"),
        (951, generate_text(905, 90)),
        (952, generate_text(906, 89)),
    ]
    docs = documents(spark, [*make_edge_case_rows(), *duplicates])
    expected = [
        row
        for index, row in enumerate(docs.collect())
        if index in (0, 1, 4, 5, 7, 8, 9)
    ]
    assert sorted(deduplicate_by_cluster(docs).collect(), key=str) == sorted(
        expected, key=str
    )


def test_deduplication_without_broadcast_keeps_same_rows_and_shuffles_text_once(
    spark, request
):
    rows = [
        (doc_id, text, i)
        for doc_id in (None, 7, 8)
        for text in ("one text", None)
        for i in range(5)
    ]
    docs = materialize(
        spark.createDataFrame(rows, "doc_id long, text string, best int")
    )
    broadcast_rows = deduplicate_by_cluster(docs).collect()
    request.getfixturevalue("as_on_a_cluster")
    shuffled_df = deduplicate_by_cluster(docs)
    assert count_string_shuffles(shuffled_df) == 1
    assert sorted(shuffled_df.collect(), key=str) == sorted(broadcast_rows, key=str)
    assert [row.doc_id for row in broadcast_rows if row.text] == [7] and len(
        broadcast_rows
    ) == 16


def test_null_texts_form_singleton_clusters_and_empty_input_returns_no_rows(spark):
    rows = cluster_near_duplicates(
        documents(spark, [(1, None), (2, None), (None, "x"), (None, "x")])
    ).collect()
    assert [(row.class_id, row.n_links) for row in rows] == [
        (1, 0),
        (2, 0),
        (None, 1),
        (None, 1),
    ]
    assert deduplicate_by_cluster(documents(spark, [])).collect() == []


def test_posterior_matches_numerical_integration():
    similarity = np.linspace(0, 1, 200_001)
    density = similarity**22 * (1 - similarity) ** 10
    assert probability_above_threshold(0.8, 22, 32) == pytest.approx(
        density[160_000:].sum() / density.sum(), rel=1e-3
    )


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    def count_retained_pairs(prefix_length):
        word_lists = [
            [f"w{pair_id}-{index}" for index in range(104)] for pair_id in range(2000)
        ]
        texts = pa.array(
            [
                " ".join(words[:n_words])
                for words in word_lists
                for n_words in (104, prefix_length)
            ]
        )
        signatures = compute_signatures(
            *hash_shingles(texts, 5), SimilarityConfig().n_hashes
        )
        return prune_candidate_pairs(
            signatures, np.arange(4000).reshape(-1, 2).T, SimilarityConfig()
        ).shape[1]

    assert count_retained_pairs(84) == 2000 and count_retained_pairs(44) == 0
