"""Tests for sharding by balanced label propagation, using graphs with planted communities."""

import random
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import with_conflicting_columns
from tollbook.llm.queries import document_shards
from tollbook.llm.sharding import assign_shards


def shard(spark, sizes, edges, num_shards, **options):
    docs = with_conflicting_columns(
        spark.createDataFrame(sizes, "doc_id long, size long").coalesce(1)
    )
    rows = assign_shards(
        docs,
        spark.createDataFrame(edges, "a long, b long").coalesce(1),
        num_shards,
        **options
    ).collect()
    assert Counter((row.doc_id, row.size) for row in rows) == Counter(sizes)
    assert all(row.before == row.row == "mine" for row in rows)
    assert_contiguous_slots(rows)
    return rows


def assert_contiguous_slots(rows):
    counts = Counter(row.shard for row in rows)
    assert {(row.shard, row.slot) for row in rows} == {
        (shard_id, n) for shard_id in counts for n in range(counts[shard_id])
    }


def get_shard_sizes(rows, num_shards):
    return [
        sum(row.size or 1 for row in rows if row.shard == shard_id)
        for shard_id in range(num_shards)
    ]


@pytest.mark.usefixtures("losing_shuffle_output")
def test_colocates_duplicate_texts_and_balances_shard_sizes(
    spark, sample_dir, sample_texts
):
    sharded_df = document_shards(spark, sample_dir)
    rows = sharded_df.collect()
    shards_by_text = defaultdict(set)
    for row in rows:
        assert row.size == len(sample_texts[row.doc_id].encode()) + 1
        shards_by_text[sample_texts[row.doc_id]].add(row.shard)
    assert len(rows) == len(sample_texts) and all(
        len(shards) == 1 for shards in shards_by_text.values()
    )
    assert max(get_shard_sizes(rows, 16)) <= 1.03 * min(get_shard_sizes(rows, 16))
    assert_contiguous_slots(rows)


def test_full_shards_swap_documents_to_reduce_edge_cut(spark):
    rng = random.Random(1)
    sizes = [(n, rng.randint(90, 110)) for n in range(1200)]
    edges = [
        (a, b)
        for a in range(1200)
        for b in range(a + 200, 1200, 200)
        if rng.random() < 0.8
    ]
    rows = shard(spark, sizes, edges, 4, slack=0.02, max_steps=4)
    shard_by_doc = {row.doc_id: row.shard for row in rows}
    # Random assignment would cut 75% of the edges.
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in edges) < 0.15 * len(edges)
    assert max(get_shard_sizes(rows, 4)) <= 1.035 * sum(get_shard_sizes(rows, 4)) / 4


def test_oversized_component_fills_one_shard_without_overloading_it(spark):
    rows = shard(spark, [(n, 10) for n in range(800)], [(n, 0) for n in range(400)], 8)
    assert max(get_shard_sizes(rows, 8)) - min(get_shard_sizes(rows, 8)) <= 20
    assert max(Counter(row.shard for row in rows if row.doc_id < 400).values()) >= 93


def test_assigns_every_row_despite_nulls_duplicates_and_invalid_edges(spark):
    sizes = [
        (None, 5),
        (None, 5),
        (1, None),
        (2, 7),
        (2, 7),
        (3, 0),
        (4, 9),
        (4, 3),
        *((n, 8) for n in range(10, 30)),
    ]
    rows = shard(spark, sizes, [(None, 1), (2, 2), (3, 99), (4, 1), (1, 4), (4, 1)], 3)
    assert len({row.shard for row in rows if row.doc_id in (1, 4)}) == 1
    assert len({row.shard for row in rows if row.doc_id == 2}) == 1


def test_handles_single_shard_and_empty_input(spark):
    assert {row.shard for row in shard(spark, [(1, 4), (2, 4)], [], 1)} == {0}
    assert shard(spark, [], [], 4) == []
