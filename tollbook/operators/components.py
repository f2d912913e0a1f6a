"""Connected components using alternating large-star and small-star contraction.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): a chain of any length
converges in a logarithmic number of iterations, and the edge count never grows. Two optimisations avoid
most iterations: each task first contracts its own edges with union-find, and components that have
converged to a star are excluded from later iterations.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least, lit

from tollbook.operators.columns import union_by_name
from tollbook.operators.joins import join_salted
from tollbook.session import materialize

# To bound memory use, a task flushes its contracted edges once it holds this many nodes.
_NODES_PER_CHUNK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph with the minimum node of their component.

    ``edges`` has two columns, both integer or both string; edges with a null endpoint are ignored. The
    result has ``node`` and ``component`` for every node except the minimum of each component.
    """
    src, dst = edges.columns
    oriented_edges = edges.select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    oriented_edges = _contract_within_partitions(oriented_edges.filter("high != low"))
    stars = []
    while not (
        non_star_nodes := materialize(_find_non_star_nodes(oriented_edges))
    ).isEmpty():
        converged, remaining = _split_off_stars(oriented_edges, non_star_nodes)
        stars.append(converged)
        oriented_edges = _contract_within_partitions(
            _small_star(materialize(_large_star(remaining)))
        )
    return union_by_name([*stars, oriented_edges]).selectExpr(
        "high AS node", "low AS component"
    )


def _find_non_star_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that are neither the centre nor a leaf of a star."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, has_lower)"
    )
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.max("has_lower").alias("has_lower")
    )
    return degrees.filter("has_lower AND degree > 1").select("node")


def _split_off_stars(
    edges: DataFrame, non_star_nodes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    lower_neighbours = edges.join(non_star_nodes.toDF("high"), "high").select("low")
    unconverged_nodes = (
        lower_neighbours.union(non_star_nodes)
        .distinct()
        .withColumn("is_unsettled", lit(True))
    )
    flagged = materialize(
        join_salted(edges, unconverged_nodes, ["low"], spread_by=["high"], how="left")
    )
    converged = flagged.filter("is_unsettled IS NULL")
    remaining = flagged.filter("is_unsettled")
    return converged.select("high", "low"), remaining.select("high", "low")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's higher neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = join_salted(edges, min_neighbours, ["low"], spread_by=["high"], how="left")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to their minimum."""
    joined = join_salted(edges, _min_neighbours(edges), ["high"], spread_by=["low"])
    return joined.selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")


def _contract_within_partitions(edges: DataFrame) -> DataFrame:
    """Connect each node directly to the minimum node reachable within its chunk of the partition."""

    # Nested so that it is pickled by value and executors don't need this package installed.
    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents = {}

        def find_root(node):
            while node in parents:
                grandparent = parents.get(parents[node], parents[node])
                parents[node] = grandparent
                node = grandparent
            return node

        def build_contracted_batch(schema: pa.Schema) -> pa.RecordBatch:
            return pa.record_batch(
                [list(parents), [find_root(node) for node in parents]], schema=schema
            )

        for batch in batches:
            if len(parents) >= _NODES_PER_CHUNK:
                yield build_contracted_batch(batch.schema)
                parents.clear()
            for edge in zip(
                *(column.to_pylist() for column in batch.columns), strict=True
            ):
                low, high = sorted(map(find_root, edge))
                if low != high:
                    parents[high] = low
        if parents:
            yield build_contracted_batch(batch.schema)

    # distinct() shuffles on both endpoints, so even a high-degree node's edges are evenly distributed.
    return materialize(edges.distinct().mapInArrow(union_find, edges.schema))
