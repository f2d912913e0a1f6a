"""Tests for repeated substring removal against a brute-force sliding-window reference."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tollbook.llm.queries import repeated_passages
from tollbook.llm.repeats import remove_repeats
from tollbook.llm.suffix_arrays import sample_suffixes
from tollbook.llm.suffix_index import SuffixIndex
from tollbook.session import shuffle_partitions


def brute_force_remove_repeats(texts, window):
    """Yield the removed byte ranges and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(text[n : n + window])
        for text in encoded
        for n in range(len(text) - window + 1)
    )
    for text in encoded:
        removed = np.zeros(len(text), bool)
        for n in range(len(text) - window + 1):
            if counts[hash(text[n : n + window])] > 1:
                removed[n : n + window] = True
        spans = np.flatnonzero(np.diff(removed, prepend=False, append=False)).reshape(
            -1, 2
        )
        yield [tuple(span) for span in spans.tolist()], np.frombuffer(text, np.uint8)[
            ~removed
        ].tobytes()


def assert_matches_brute_force(docs, index, **options):
    rows = remove_repeats(docs, index, **options).collect()
    assert len(rows) == docs.count()
    assert [(row.removed, row.kept) for row in rows] == list(
        brute_force_remove_repeats([row.text for row in rows], index.min_bytes)
    )


def generate_repetitive_texts(seed, count):
    """Generate small-alphabet texts with varied repeats just above and below 24 bytes long."""
    rng = random.Random(seed)
    parts = ["".join(rng.choices("ab\0é", k=rng.randint(3, 22))) for _ in range(40)]
    return [(n, "".join(rng.choices(parts, k=rng.randint(1, 7)))) for n in range(count)]


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_texts):
    reference_results = zip(
        sample_texts.items(),
        brute_force_remove_repeats(sample_texts.values(), 400),
        strict=True,
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for (doc_id, text), (spans, remaining) in reference_results
    ]
    assert sorted(repeated_passages(spark, sample_dir).collect()) == sorted(expected)


def test_handles_boundaries_periodic_texts_and_edge_case_rows(spark, tmp_path):
    passage = generate_text(1, 200)
    long_text = generate_text(2, 110_000)
    texts = [
        f"A{passage[:400]}B",
        f"C{passage[:400]}",
        f"D{passage[500:899]}E",
        f"F{passage[500:899]}G",
    ]
    texts += [
        "x" * 400,
        "y" * 401,
        "!" + "echo " * 500 + "?",
        long_text,
        long_text[262_000:263_000],
    ]
    docs = documents(spark, [*enumerate(texts), *make_edge_case_rows()])
    index = SuffixIndex(spark, str(tmp_path))
    index.add(docs, batches=2)
    assert_matches_brute_force(docs, index)


def test_skewed_prefixes_match_brute_force_without_broadcasts(
    spark, tmp_path, as_on_a_cluster
):
    docs = documents(spark, generate_repetitive_texts(1, 150))
    index = SuffixIndex(spark, str(tmp_path), min_bytes=24, head_bytes=8)
    index.add(docs)
    assert_matches_brute_force(docs, index, crowd=6)


def test_levels_merge_geometrically_across_index_reopens(spark, tmp_path):
    rows = generate_repetitive_texts(2, 150)
    level_sizes = []
    for start in range(0, 150, 30):
        index = SuffixIndex(spark, str(tmp_path), min_bytes=24, head_bytes=8)
        index.add(documents(spark, rows[start : start + 30]))
        level_sizes.append([len(level) for level in index.levels])
    assert level_sizes == [[1], [2], [2, 1], [4], [4, 1]]
    buckets = [
        pq.read_table(file)["head"].to_pylist()
        for file in tmp_path.glob("loads/*/level-0-4/*.parquet")
    ]
    assert len(buckets) == shuffle_partitions(spark) and all(
        heads == sorted(set(heads)) for heads in buckets
    )
    assert_matches_brute_force(documents(spark, rows), index)
    with pytest.raises(ValueError, match="min_bytes 24"):
        SuffixIndex(spark, str(tmp_path))


def test_periodic_text_yields_few_suffixes():
    assert len(list(sample_suffixes(b"echo " * 20_000, 400, 48))) < 10


def test_handles_empty_input(spark, tmp_path):
    index = SuffixIndex(spark, str(tmp_path))
    index.add(documents(spark, []), batches=2)
    assert_matches_brute_force(documents(spark, []), index)
