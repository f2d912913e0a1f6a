"""Test the generic operators against brute-force references, using skewed data across multiple partitions."""

import random
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    first,
    lit,
    row_number,
    spark_partition_id,
)

from tests.comparing import assert_same_rows
from tollbook.operators import joins, pruning, ranking, similarity
from tollbook.operators.components import connected_components


@pytest.fixture
def skewed(spark):
    """Return 1,000 unsorted rows, half with key 0 and some with a null key."""
    return spark.range(1000, numPartitions=5).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 7 > 0 THEN id % 50 END AS key",
        "hash(id) % 9 AS score",
    )


def test_number_rows_returns_consecutive_numbers_in_sort_order(skewed, as_on_a_cluster):
    numbered = ranking.number_rows(
        skewed, [desc("score"), "id"], "number", first=2**31 - 5
    ).collect()
    sorted_rows = sorted(skewed.collect(), key=lambda row: (-row.score, row.id))
    assert [(row.number, row.id) for row in numbered] == list(
        enumerate((row.id for row in sorted_rows), 2**31 - 5)
    )


def test_rank_in_groups_matches_window_functions(skewed, as_on_a_cluster):
    ranked = ranking.rank_in_groups(
        skewed, ["key"], ["score", "id"], from_first={"first_id": col("id")}
    )
    window = Window.partitionBy("key")
    expected = skewed.withColumns(
        {
            "position": row_number().over(window.orderBy("score", "id")).cast("long"),
            "group_size": count("*").over(window),
            "first_id": first("id").over(window.orderBy("score", "id")),
        }
    )
    assert_same_rows(ranked.select(expected.columns), expected)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_joins_match_plain_join_and_distribute_hot_key(
    spark, skewed, as_on_a_cluster, how
):
    lookup = spark.range(40).selectExpr("nullif(id % 30, 29) AS key", "id AS label")
    expected = skewed.join(lookup, ["key"], how)
    salted = joins.join_salted(skewed, lookup, ["key"], ["id"], how)
    for joined in (salted, joins.join_lookup(skewed, lookup, ["key"], how)):
        assert_same_rows(joined, expected)
        hot_key_counts = Counter(
            partition_id
            for key, partition_id in joined.select(
                "key", spark_partition_id()
            ).collect()
            if key == 0
        )
        assert max(hot_key_counts.values()) < 0.8 * hot_key_counts.total()


def test_lookup_is_broadcast_only_within_limit(spark, skewed, configure, capsys):
    lookup = spark.range(10).toDF("key")
    for limit, is_broadcast in (("1000", True), ("50", False)):
        configure(joins.BROADCAST_LIMIT_SETTING, limit)
        joins.join_lookup(skewed, lookup, ["key"]).explain()
        assert ("Broadcast" in capsys.readouterr().out) == is_broadcast


@pytest.mark.parametrize(
    ("max_ranges", "passing"),
    [(9, [1, 3, 9]), (2, [1, 2, 3, 9]), (1, list(range(1, 10)))],
)
def test_date_ranges_cover_input_dates_and_prune_largest_gaps(
    spark, max_ranges, passing
):
    df = spark.range(12).selectExpr("id", "date_add(DATE'9999-12-25', int(id)) AS day")
    date_ranges = pruning.DateRanges.covering(
        df.selectExpr("if(id IN (1, 3, 9), day, NULL) AS day"), "day", max_ranges
    )
    assert [
        row.id for row in df.filter(date_ranges.contain("day")).select("id").collect()
    ] == passing
    assert pruning.DateRanges.covering(df.limit(0), "day").ends == ()


def test_many_to_many_join_emits_each_pair_once_with_skew_on_both_sides(
    spark, as_on_a_cluster
):
    left, right = (
        spark.range(60).selectExpr("if(id < 40, 0, id % 7) AS key", f"id AS {side}")
        for side in "ab"
    )
    joined = joins.join_many_to_many(left, right, ["key"], ["a"], ["b"])
    assert sorted(joined.collect()) == sorted(left.join(right, "key").collect())


def test_connected_components_on_path_star_and_cycle_graphs(spark, as_on_a_cluster):
    nodes = random.Random(1).sample(range(10_000), 700)
    path = nodes[:300]
    star = nodes[300:690]
    cycle = nodes[690:]
    edges = [
        *zip(path, path[1:], strict=False),
        *[(max(star), node) for node in star],
        *zip(cycle, [*cycle[1:], cycle[0]], strict=True),
        (path[0], None),
    ]
    labels = connected_components(
        spark.createDataFrame(edges, "one BIGINT, other BIGINT")
    ).collect()
    expected = [
        (node, min(component))
        for component in (path, star, cycle)
        for node in component
        if node != min(component)
    ]
    assert sorted(map(tuple, labels)) == sorted(expected)


def is_one_edit_apart(left, right):
    max_len = max(len(left), len(right))
    return abs(len(left) - len(right)) <= 1 and any(
        left[:i] == right[:i]
        and left[::-1][: max_len - i - 1] == right[::-1][: max_len - i - 1]
        for i in range(max_len)
    )


def test_one_edit_signatures_have_full_recall_and_are_exact_with_enough_gaps(
    spark, as_on_a_cluster
):
    words = [
        "".join(letters)
        for size in range(1, 6)
        for letters in product("aé📱", repeat=size)
    ] + ["aa"] * 2
    df = spark.createDataFrame(
        list(enumerate(zip(words))), "member INT, value STRUCT<w: STRING>"
    )

    def find_candidates(max_gaps):
        signatures = similarity.one_edit_signatures(col("value.w"), max_gaps=max_gaps)
        pairs = similarity.find_similar_pairs(
            df, signatures, lit(0), accept=lambda score: score == 0
        )
        return sorted(pairs.select("member_a", "member_b").collect())

    expected = [
        (a, b)
        for a, b in combinations(range(len(words)), 2)
        if is_one_edit_apart(words[a], words[b])
    ]
    assert find_candidates(max_gaps=6) == expected
    assert set(find_candidates(max_gaps=2)) > set(expected)


def test_minhash_recall_matches_theoretical_rate(spark):
    # 2,000 pairs of sets, each with a Jaccard similarity of 0.7.
    sets = spark.range(4000).selectExpr(
        "id DIV 2 AS pair", "if(id % 2 = 0, sequence(1, 8), sequence(2, 10)) AS pieces"
    )
    signatures = similarity.minhash_signatures(
        col("pieces"), col("pair"), bands=5, hashes_per_band=4
    )
    collisions = (
        sets.select("pair", explode(signatures))
        .groupBy("pair", "col")
        .count()
        .filter("count = 2")
    )
    assert collisions.select("pair").distinct().count() / 2000 == pytest.approx(
        1 - (1 - 0.7**4) ** 5, abs=0.04
    )
