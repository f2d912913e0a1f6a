"""Approximate nearest neighbour search by cosine similarity, using a permutation index.

Each vector is represented by a ranked list of its nearest pivots, and similar vectors have similar rankings (Amato and
Savino, "Approximate Similarity Search in Metric Spaces Using Inverted Files", 2008). The index is partitioned into
equal-sized segments, each with an inverted index from pivots to the vectors that rank them. A query reads the posting
lists of its pivots, sorts the segment by Spearman footrule distance, and reranks the top candidates by exact cosine.

Input tables have ``vec_id`` and ``embedding`` columns. Rows are skipped if the id is null, or if the vector is null,
zero, differs in dimension from the pivots, or has a null or non-finite component. Duplicate ids keep their highest
score. Other columns are ignored, and an empty table yields no neighbours.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tollbook.llm.tasks import offsets, prepare_workers, concat_ranges
from tollbook.session import materialize, shuffle_partitions

_SEGMENT_SCHEMA = (
    "segment int, vec_ids array<long>, vectors binary,"
    " list_starts array<long>, posted_rows array<int>, posted_ranks array<short>"
)
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class PermutationIndex:
    """L2-normalized ``pivots``, the number of pivots indexed per vector, and the materialized ``segments`` table."""

    pivots: np.ndarray
    depth: int
    segments: DataFrame
    n_segments: int


def build_index(
    vectors: DataFrame,
    n_pivots: int = 1024,
    depth: int = 64,
    sample_size: int = 2048,
    segment_rows: int = 4096,
) -> PermutationIndex:
    """Index every valid row by its ``depth`` nearest pivots.

    Pivots are chosen by farthest-point sampling from a hash-based sample of ``sample_size`` distinct vectors of the
    most common dimension. Rows are hash-partitioned into segments by id, so clustered vectors cannot cause skew.
    """
    dimension_counts = (
        _filter_valid_vectors(vectors)
        .groupBy(size("embedding").alias("length"))
        .count()
    )
    dimension, count = dimension_counts.orderBy(desc("count"), "length").first() or (
        1,
        0,
    )
    valid_df = _filter_valid_vectors(vectors, dimension)
    sample = (
        valid_df.select("embedding")
        .distinct()
        .orderBy(xxhash64("embedding"))
        .limit(sample_size)
        .toArrow()
    )
    pivots = _sample_farthest_points(
        _l2_normalize(_to_matrix(sample, dimension)), n_pivots
    )
    depth, n_segments = min(depth, len(pivots)), max(1, -(-count // segment_rows))

    def index_segment(segment: pa.Table) -> pa.Table:
        return _build_inverted_index(segment, pivots, depth)

    prepare_workers(vectors.sparkSession)
    segmented_df = valid_df.withColumn(
        "segment", pmod(F.hash("vec_id"), lit(n_segments))
    )
    segments = materialize(
        segmented_df.groupBy("segment").applyInArrow(index_segment, _SEGMENT_SCHEMA)
    )
    return PermutationIndex(pivots, depth, segments, n_segments)


def find_nearest_neighbours(
    index: PermutationIndex,
    queries: DataFrame,
    k: int,
    first_rerank: int = 128,
    block_rows: int = 4096,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

    Rows with the query's own id are excluded, and ties go to the lower id. Each segment reranks its top
    ``first_rerank`` candidates by footrule distance, then keeps tripling the total until the result stops changing.
    Setting it to the segment size makes the search exact. A task holds one segment and about ``block_rows`` queries.
    """
    pivots, depth = index.pivots, index.depth
    valid_df = materialize(_filter_valid_vectors(queries, pivots.shape[1]).distinct())
    n_blocks = max(1, -(-valid_df.count() // block_rows))

    def search(block: pa.Table, segment: pa.Table) -> pa.Table:
        results = (
            _search_segment(block, segment, pivots, depth, k, first_rerank)
            if len(block) and len(segment)
            else []
        )
        return pa.Table.from_batches(results, _RESULT_SCHEMA)

    def replicate_and_group(
        df: DataFrame, key_column: str, n_copies: int
    ) -> GroupedData:
        replicated = df.withColumn(
            key_column, explode(sequence(lit(0), lit(n_copies - 1)))
        )
        return replicated.repartition(
            shuffle_partitions(df.sparkSession), "segment", "block"
        ).groupBy("segment", "block")

    blocks = replicate_and_group(
        valid_df.withColumn("block", pmod(F.hash("vec_id"), lit(n_blocks))),
        "segment",
        index.n_segments,
    )
    candidates = blocks.cogroup(
        replicate_and_group(index.segments, "block", n_blocks)
    ).applyInArrow(search, "query_id long, vec_id long, score double")
    best_scores = candidates.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return best_scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def measure_recall(
    index: PermutationIndex, queries: DataFrame, k: int, first_rerank: int = 128
) -> float:
    """Return recall@k against a brute-force search, or 1 if there are no true neighbours."""
    exact = find_nearest_neighbours(index, queries, k, first_rerank=2**31).select(
        "query_id", "vec_id"
    )
    approximate = find_nearest_neighbours(index, queries, k, first_rerank)
    n_expected, n_hits = (
        exact.join(approximate, exact.columns, "left")
        .select(F.count("*"), F.count("rank"))
        .first()
    )
    return n_hits / n_expected if n_expected else 1.0


def _filter_valid_vectors(
    vectors: DataFrame, dimension: int | None = None
) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    ).dropna()
    # Spark orders NaN above infinity, so one comparison rules out both.
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    df = df.filter(is_finite & exists("embedding", lambda x: x != 0))
    return df if dimension is None else df.filter(size("embedding") == dimension)


def _to_matrix(table: pa.Table, dimension: int) -> np.ndarray:
    return pc.list_flatten(table["embedding"]).to_numpy().reshape(-1, dimension)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    # Scaling by a power of two is lossless and keeps the squares from overflowing or underflowing.
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _sample_farthest_points(sample: np.ndarray, count: int) -> np.ndarray:
    """Greedily select up to ``count`` vectors, each the farthest from those already selected."""
    selected = []
    max_similarity = np.full(len(sample), -np.inf)
    for _ in range(min(count, len(sample))):
        selected.append(max_similarity.argmin())
        max_similarity = np.maximum(max_similarity, sample @ sample[selected[-1]])
    return sample[selected].astype(np.float32)


def _rank_nearest_pivots(
    unit_vectors: np.ndarray, pivots: np.ndarray, depth: int
) -> np.ndarray:
    distances = -(unit_vectors.astype(np.float32) @ pivots.T)
    nearest = np.argpartition(distances, depth - 1, axis=1)[:, :depth]
    return np.take_along_axis(
        nearest, np.take_along_axis(distances, nearest, axis=1).argsort(axis=1), axis=1
    )


def _build_inverted_index(
    segment: pa.Table, pivots: np.ndarray, depth: int
) -> pa.Table:
    segment = segment.sort_by("vec_id")
    unit_vectors = _l2_normalize(_to_matrix(segment, pivots.shape[1]))
    pivot_ids = _rank_nearest_pivots(unit_vectors, pivots, depth).ravel()
    posting_rows, posting_ranks = np.divmod(np.argsort(pivot_ids, kind="stable"), depth)
    return pa.table(
        {
            "segment": segment["segment"][:1],
            "vec_ids": [segment["vec_id"].to_numpy()],
            "vectors": [unit_vectors.tobytes()],
            "list_starts": [offsets(np.bincount(pivot_ids, minlength=len(pivots)))],
            "posted_rows": [posting_rows.astype(np.int32)],
            "posted_ranks": [posting_ranks.astype(np.int16)],
        }
    )


def _search_segment(
    queries: pa.Table,
    segment: pa.Table,
    pivots: np.ndarray,
    depth: int,
    k: int,
    first_rerank: int,
) -> Iterator[pa.RecordBatch]:
    vec_ids, list_starts, posting_rows, posting_ranks = (
        segment[name][0].values.to_numpy()
        for name in ("vec_ids", "list_starts", "posted_rows", "posted_ranks")
    )
    vectors = np.frombuffer(segment["vectors"][0].as_py()).reshape(len(vec_ids), -1)
    query_vectors = _l2_normalize(_to_matrix(queries, pivots.shape[1]))
    list_sizes = np.diff(list_starts)
    permutations = _rank_nearest_pivots(query_vectors, pivots, depth)
    for query_id, query, pivot_ids in zip(
        queries["vec_id"].to_numpy(), query_vectors, permutations, strict=True
    ):
        # With every unlisted pivot ranked at `depth`, the footrule distance is a constant minus twice the weight sum.
        postings = concat_ranges(list_starts[pivot_ids], list_sizes[pivot_ids])
        weights = depth - np.maximum(
            posting_ranks[postings], np.repeat(np.arange(depth), list_sizes[pivot_ids])
        )
        footrule = depth * (depth + 1) - 2 * np.bincount(
            posting_rows[postings], weights, len(vec_ids)
        )
        order = np.argsort(footrule * len(vec_ids) + np.arange(len(vec_ids)))
        rows, scores = _rerank(
            order[vec_ids[order] != query_id], vec_ids, vectors, query, k, first_rerank
        )
        yield pa.record_batch(
            [np.full(len(rows), query_id), vec_ids[rows], scores], _RESULT_SCHEMA
        )


def _rerank(
    candidates: np.ndarray,
    vec_ids: np.ndarray,
    vectors: np.ndarray,
    query: np.ndarray,
    k: int,
    first_rerank: int,
) -> tuple[np.ndarray, np.ndarray]:
    top_rows = np.zeros(0, int)
    scores = np.zeros(0)
    n_scored = 0
    while len(rows := candidates[n_scored : max(3 * n_scored, first_rerank)]):
        n_scored += len(rows)
        # Avoid a matrix product: its rounding depends on the row, so identical vectors could score differently.
        exact_scores = (vectors[rows] * query).sum(axis=1)
        meets_cutoff = exact_scores >= (scores[-1] if len(top_rows) == k else -np.inf)
        if not meets_cutoff.any():
            break
        top_rows = np.append(top_rows, rows[meets_cutoff])
        scores = np.append(scores, exact_scores[meets_cutoff])
        ranking = np.lexsort((vec_ids[top_rows], -scores))
        deduplicated = ranking[
            np.sort(np.unique(vec_ids[top_rows[ranking]], return_index=True)[1])
        ]
        top_rows = top_rows[deduplicated[:k]]
        scores = scores[deduplicated[:k]]
    return top_rows, scores
