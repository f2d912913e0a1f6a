"""Assign documents to balanced shards, co-locating linked documents with balanced label propagation.

The method follows Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs" (2013). Each
iteration proposes moving documents to the shard with most of their neighbours, and accepts the highest-gain moves
within quotas. Unlinked documents skip propagation and are assigned afterwards to balance the shards. All work uses
DataFrame operations, and only totals per pair of shards are collected to the driver.
"""

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    expr,
    floor,
    from_json,
    greatest,
    lit,
    log2,
    pmod,
    struct,
    xxhash64,
)

from tollbook.operators.columns import union_by_name
from tollbook.operators.joins import join_salted
from tollbook.session import materialize, shuffle_partitions


def build_equality_edges(docs: DataFrame, column: str) -> DataFrame:
    """Link the rows that share a non-null value of ``column`` to the lowest ``doc_id`` among them."""
    rows = docs.select("doc_id", col(column).alias("value")).dropna()
    groups = rows.groupBy("value").agg(
        F.min("doc_id").alias("other_id"), F.count("*").alias("members")
    )
    return join_salted(
        rows, groups.filter("members > 1"), ["value"], spread_by=["doc_id"]
    ).select("doc_id", "other_id")


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    shards: int,
    slack: float = 0.0,
    max_steps: int = 12,
) -> DataFrame:
    """Add a zero-based ``shard`` and a consecutive ``slot`` within it to rows with ``doc_id`` and ``size``.

    ``links`` is an undirected edge list with two id columns. Duplicate edges and edges with a null or unknown endpoint
    are ignored. Except for equal-size swaps, no move grows a shard beyond ``1 + slack`` times the mean shard size, so
    larger groups are split. Rows that share a linked id move together. A null size counts as 1. Ties are broken by id
    hash. ``docs`` is scanned several times, so it should be a materialized table without the text column.
    Other columns are preserved unless an added column has the same name. Empty input produces empty output.
    """
    size = greatest(col("size").cast("long"), lit(1)).alias("size")
    rows = docs.select("doc_id", size, struct("*").alias("row"))
    total_size, mean_size = rows.select(F.sum("size"), avg("size")).fillna(0).first()
    symmetric_expr = "stack(2, one, other, other, one) AS (doc_id, neighbour)"
    edges = materialize(
        links.toDF("one", "other").dropna().selectExpr(symmetric_expr).distinct()
    )
    nodes = (
        rows.groupBy("doc_id")
        .agg(F.sum("size").alias("size"))
        .join(edges.select("doc_id").distinct(), "doc_id")
    )
    assignments = _propagate_labels(
        materialize(nodes), edges, shards, (1 + slack) * total_size / shards, max_steps
    )

    joined = materialize(
        join_salted(
            rows, assignments.drop("size"), ["doc_id"], spread_by=["size"], how="left"
        )
    )
    assigned = joined.dropna(subset="shard")
    unlinked = joined.filter("shard IS NULL").drop("shard")
    # Assign small documents last so they can correct the imbalance left by the large ones.
    for subset in (
        unlinked.filter(col("size") > mean_size),
        unlinked.filter(col("size") <= mean_size),
    ):
        assigned = union_by_name(
            [
                assigned,
                materialize(
                    _fill_least_loaded_shards(subset, _loads(assigned, shards))
                ),
            ]
        )
    numbered = _add_cumulative_weight(assigned, lit(1), within=["shard"])
    row = col("row").withField("shard", col("shard")).withField("slot", col("before"))
    return numbered.select(row.alias("row")).select("row.*")


def _propagate_labels(
    nodes: DataFrame, edges: DataFrame, shards: int, capacity: float, max_steps: int
) -> DataFrame:
    """Distribute nodes evenly, then move them until no move has a gain or two consecutive steps accept no moves."""
    assignments, idle_steps = (
        materialize(_fill_least_loaded_shards(nodes, [0] * shards)),
        0,
    )
    for step in range(max_steps):
        proposals = materialize(
            _propose_moves(assignments, edges, follow_lower=step % 2 == 0)
        )
        if proposals.isEmpty():
            break
        moves = materialize(
            _accept_moves(
                proposals.filter("has_turn"),
                [capacity - load for load in _loads(assignments, shards)],
            )
        )
        idle_steps = idle_steps + 1 if moves.isEmpty() else 0
        if idle_steps == 2:
            break
        updated = assignments.join(moves, "doc_id", "left").selectExpr(
            "doc_id", "size", "coalesce(target, shard) AS shard"
        )
        assignments = materialize(updated)
    return assignments


def _loads(assignments: DataFrame, shards: int) -> list[int]:
    loads = dict(assignments.groupBy("shard").sum("size").collect())
    return [loads.get(shard, 0) for shard in range(shards)]


def _fill_least_loaded_shards(df: DataFrame, loads: Sequence[int]) -> DataFrame:
    """Assign each row a ``shard`` by water-filling, bringing the least loaded shards up to the same load."""
    total_size = df.agg(F.sum("size")).first()[0] or 0
    target_load = min(
        (total_size + load_sum) / count
        for count, load_sum in enumerate(accumulate(sorted(loads)), start=1)
    )
    boundaries = list(accumulate(max(target_load - load, 0.0) for load in loads))[:-1]
    midpoint = col("before") + col("size") / 2
    shard = F.size(
        F.filter(
            lit(boundaries).cast("array<double>"), lambda boundary: boundary <= midpoint
        )
    )
    return _add_cumulative_weight(df, col("size")).select(
        *df.columns, shard.alias("shard")
    )


def _propose_moves(
    assignments: DataFrame, edges: DataFrame, follow_lower: bool
) -> DataFrame:
    """Return documents with more neighbours in another shard, with the best ``target`` and the ``gain`` in neighbours.

    Two neighbours moving at once would only swap shards. To prevent this oscillation, steps alternate between
    allowing moves only towards a neighbour with a lower id and only towards one with a higher id.
    """
    neighbour_shards = assignments.selectExpr("doc_id AS neighbour", "shard AS target")
    is_eligible = (
        col("neighbour") < col("doc_id")
        if follow_lower
        else col("neighbour") > col("doc_id")
    )
    tiebreaker = F.max(xxhash64("neighbour")).alias("lot")
    votes = (
        join_salted(
            edges.filter("doc_id != neighbour"),
            neighbour_shards,
            ["neighbour"],
            spread_by=["doc_id"],
        )
        .groupBy("doc_id", "target")
        .agg(
            F.count("*").alias("votes"),
            bool_or(is_eligible).alias("has_turn"),
            tiebreaker,
        )
    )
    candidates = votes.join(assignments, "doc_id").groupBy("doc_id", "size", "shard")
    best = candidates.agg(
        F.max(struct("votes", "lot", "target", "has_turn")).alias("best"),
        expr("sum(if(target = shard, votes, 0))").alias("at_home"),
    )
    gains = best.selectExpr(
        "doc_id",
        "size",
        "shard",
        "best.target",
        "best.has_turn",
        "best.votes - at_home AS gain",
    )
    return gains.filter("gain > 0")


def _accept_moves(proposals: DataFrame, free_capacity: Sequence[float]) -> DataFrame:
    """Return ``doc_id`` and ``target`` for the moves that fit their shard pair's quota, ranked by gain per byte."""
    pair_totals = proposals.groupBy("shard", "target").sum("size").collect()
    demand = {(source, target): size for source, target, size in pair_totals}
    quotas = from_json(
        lit(json.dumps(_compute_move_quotas(demand, free_capacity))),
        "array<array<double>>",
    )
    ranked = _add_cumulative_weight(
        proposals,
        col("size"),
        ["shard", "target"],
        first=floor(log2(expr("size / gain"))),
    )
    within_quota = col("before") + col("size") <= quotas[col("target")][col("shard")]
    return ranked.filter(within_quota).select("doc_id", "target")


def _compute_move_quotas(
    demand: Mapping[tuple[int, int], int], free_capacity: Sequence[float]
) -> list[list[float]]:
    """Return the bytes each shard may accept from each source: what it sends back plus a share of its free capacity.

    A shard over capacity accepts less than it sends, by the amount of its excess.
    """
    quotas = []
    for target, free_bytes in enumerate(free_capacity):
        requested = [
            demand.get((source, target), 0) for source in range(len(free_capacity))
        ]
        swapped = [
            min(size, demand.get((target, source), 0))
            for source, size in enumerate(requested)
        ]
        shares = (
            swapped
            if free_bytes < 0
            else [size - swap for size, swap in zip(requested, swapped, strict=True)]
        )
        scale = free_bytes / max(sum(shares), 1)
        quotas.append(
            [swap + share * scale for swap, share in zip(swapped, shares, strict=True)]
        )
    return quotas


def _add_cumulative_weight(
    df: DataFrame,
    weight: Column,
    within: Sequence[str] = (),
    first: Column | None = None,
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``weight`` in each group, ordered by ``first`` and then by hash.

    Each group is split into hash buckets that are summed in parallel, so only bucket totals are summed sequentially.
    """
    row_hash = xxhash64("doc_id", "size", *within)
    bucket = struct(
        lit(0) if first is None else first,
        pmod(row_hash, lit(shuffle_partitions(df.sparkSession))),
    )
    bucketed = df.withColumns({"lane": bucket, "weight": weight})
    frame = (Window.unboundedPreceding, Window.currentRow)
    bucket_totals = bucketed.groupBy(*within, "lane").agg(
        F.sum("weight").alias("weight")
    )
    bucket_cumsum = F.sum("weight").over(
        Window.partitionBy(*within).orderBy("lane").rowsBetween(*frame)
    )
    row_cumsum = F.sum("weight").over(
        Window.partitionBy(*within, "lane").orderBy(row_hash).rowsBetween(*frame)
    )
    bucket_offsets = bucket_totals.select(
        *within, "lane", (bucket_cumsum - col("weight")).alias("lane_start")
    )
    joined = bucketed.withColumn("in_lane", row_cumsum - col("weight")).join(
        bucket_offsets, [*within, "lane"]
    )
    return joined.select(
        *df.columns, (col("lane_start") + col("in_lane")).alias("before")
    )
