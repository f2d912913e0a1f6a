"""Self-join a corpus on the Jaccard similarity of word shingles.

Texts are first deduplicated exactly, then bucketed by MinHash LSH band. Each bucket, whatever its size, is split into
blocks, and each pair of blocks forms a tile processed by one task. Tiles first prune pairs using only signatures; texts
are then fetched and verified for the remaining pairs. Candidate pairs are never shuffled, and each pair is evaluated in
exactly one tile, that of its first matching band.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    greatest,
    isnull,
    lit,
    min_by,
    posexplode,
    sort_array,
    struct,
    substring,
    to_json,
    xxhash64,
)

from tollbook.llm.minhash import (
    SIGNATURE_TYPE,
    SimilarityConfig,
    prune_candidate_pairs,
    hash_shingles,
    compute_signatures,
)
from tollbook.llm.tasks import (
    Batches,
    map_batches,
    offsets,
    concat_ranges,
    sanitized_text,
    slice_by_weight,
    split_batches,
    rebatch_by_key,
)
from tollbook.llm.text_keys import join_by_text_key, fetch_texts, text_key
from tollbook.llm.words import to_arrow_array, as_utf8_buffer
from tollbook.operators.components import connected_components
from tollbook.operators.joins import fits_broadcast, join_salted
from tollbook.session import materialize, shuffle_partitions

_PAIR_BATCH_SIZE = 200_000
# A text's side in a tile: in a block paired with itself, or in the lower or upper of two different blocks.
_OWN, _LOWER, _UPPER = range(3)


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``class_id`` (lowest ``doc_id`` in the connected component) and ``n_links`` (count of directly linked rows).

    Rows with identical texts are linked, including duplicate rows and texts without words. Null texts are never linked.
    A null ``doc_id`` is used as the ``class_id`` only if the cluster has no non-null id.
    Texts are compared in full. Existing columns are preserved unless an added column has the same name. Empty input
    gives empty output.
    """
    membership = _compute_cluster_membership(docs, config).select(
        "text_key", "class_id", "n_links"
    )
    singleton_defaults = {
        "class_id": coalesce("class_id", "doc_id"),
        "n_links": coalesce("n_links", lit(0)),
    }
    return join_by_text_key(docs, membership).withColumns(singleton_defaults)


def deduplicate_by_cluster(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the row with the lowest ``doc_id`` in each cluster from ``cluster_near_duplicates``, unchanged.

    Ties are broken by text hash, then by row hash. All rows with null text are kept.
    Texts are filtered with a broadcast join if the membership table fits the broadcast limit, otherwise in one shuffle.
    """
    membership = _compute_cluster_membership(docs, config).select(
        "text_key", "class_id", "copies", "stays"
    )
    keyed_docs = docs.select(
        col("doc_id").cast("long"),
        "text",
        struct("*").dropFields("text").alias("rest"),
        text_key(),
    )
    representatives = (
        _select_representatives_in_place(keyed_docs, membership)
        if fits_broadcast(membership)
        else _select_representatives_by_shuffle(keyed_docs, membership)
    )
    columns = [
        col("text") if name.lower() == "text" else col("rest")[name]
        for name in docs.columns
    ]
    return representatives.select(columns).toDF(*docs.columns)


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return all similar pairs of distinct texts as ``doc_id``, ``other_id`` and ``jaccard``.

    Each text is identified by its lowest ``doc_id``. Unlike the clustering output, the result grows quadratically with
    the size of a near-duplicate group.
    """
    tiles = _build_candidate_tiles(docs, _distinct_texts(docs, config), config)
    edges = map_batches(
        tiles, partial(_emit_edges, config), "one long, other long, jaccard double"
    )
    sorted_ids = sort_array(array("one", "other"))
    return edges.select(
        sorted_ids[0].alias("doc_id"), sorted_ids[1].alias("other_id"), "jaccard"
    )


def _select_representatives_in_place(
    keyed_docs: DataFrame, membership: DataFrame
) -> DataFrame:
    joined = keyed_docs.join(broadcast(membership), "text_key", "left")
    unique_docs = joined.filter("copies IS NULL OR (stays AND copies = 1)").select(
        "text", "rest"
    )
    duplicate_docs = joined.filter("stays AND copies > 1 AND doc_id <=> class_id")
    return unique_docs.union(
        duplicate_docs.groupBy("text").agg(min_by("rest", _row_hash()).alias("rest"))
    )


def _select_representatives_by_shuffle(
    keyed_docs: DataFrame, membership: DataFrame
) -> DataFrame:
    """Select one row per cluster. Partial aggregation shuffles one copy of a text per task, so no salting is needed."""
    best_copy = min_by(
        struct("text", "rest"), struct(isnull("doc_id"), "doc_id", _row_hash())
    ).alias("best")
    texts = keyed_docs.filter("text IS NOT NULL").groupBy("text_key").agg(best_copy)
    representatives = texts.join(
        membership.filter("NOT stays"), "text_key", "left_anti"
    ).select("best.*")
    return representatives.union(
        keyed_docs.filter("text IS NULL").select("text", "rest")
    )


def _row_hash() -> Column:
    return xxhash64(to_json("rest"))


def _compute_cluster_membership(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Materialize one membership row for each text that has exact or near duplicates."""
    texts = _distinct_texts(docs, config)
    tiles = _build_candidate_tiles(docs, texts, config)
    edges = materialize(
        map_batches(
            tiles,
            partial(_aggregate_edges, config),
            "text_key binary, root binary, links long",
        )
    )
    components = connected_components(
        edges.select("text_key", "root")
    ).withColumnRenamed("node", "text_key")
    members = materialize(
        texts.join(
            edges.groupBy("text_key").agg(F.sum("links").alias("links")),
            "text_key",
            "left",
        )
        .filter("copies > 1 OR links > 0")
        .join(components, "text_key", "left")
        .selectExpr(
            "text_key",
            "doc_id",
            "copies",
            "coalesce(links, 0) + copies - 1 AS n_links",
            "coalesce(component, text_key) AS component",
        )
    )
    representative = F.min(struct(isnull("doc_id"), "doc_id", "text_key")).alias(
        "leader"
    )
    joined = join_salted(
        members,
        members.groupBy("component").agg(representative),
        ["component"],
        spread_by=["text_key"],
    )
    membership_exprs = [
        "leader.doc_id AS class_id",
        "leader.text_key = text_key AS stays",
    ]
    return materialize(
        joined.selectExpr("text_key", "copies", "n_links", *membership_exprs)
    )


def _distinct_texts(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    texts = docs.filter(col("text").isNotNull()).select(
        text_key(), col("doc_id").cast("long"), sanitized_text()
    )
    schema = "text_key binary, doc_id long, n_shingles long, signature binary"
    signatures = map_batches(texts, partial(_compute_text_signatures, config), schema)
    by_text = signatures.groupBy("text_key", "n_shingles", "signature")
    return materialize(
        by_text.agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )


def _assign_tiles(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign texts to tiles, recording each text's side within the tile."""
    band_bytes = config.band_width * SIGNATURE_TYPE.itemsize
    bucket_keys = [
        xxhash64(lit(n), substring("signature", n * band_bytes + 1, band_bytes))
        for n in range(config.bands)
    ]
    members = texts.select(
        "text_key", "n_shingles", posexplode(array(bucket_keys)).alias("band", "bucket")
    )
    blocks_needed = greatest(
        count("*") / config.block_texts, F.sum("n_shingles") / config.block_shingles
    )
    buckets = members.groupBy("bucket").agg(
        count("*").alias("size"), ceil(blocks_needed).alias("blocks")
    )
    shared_buckets = materialize(buckets.filter("size > 1").select("bucket", "blocks"))
    assignments = join_salted(
        members, shared_buckets, ["bucket"], spread_by=["text_key"]
    ).selectExpr(
        "*",
        "pmod(hash(text_key), blocks) AS block",
        "explode(sequence(0, blocks - 1)) AS facing",
    )
    return assignments.selectExpr(
        "xxhash64(bucket, least(block, facing), greatest(block, facing)) AS tile",
        f"CASE WHEN block = facing THEN {_OWN} WHEN block < facing THEN {_LOWER} ELSE {_UPPER} END AS side",
        "band",
        "text_key",
    )


def _build_candidate_tiles(
    docs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the tile assignments that are in a candidate pair, with their texts, partitioned and sorted by tile."""

    def partition_by_tile(df: DataFrame) -> DataFrame:
        return df.repartition(
            shuffle_partitions(docs.sparkSession), "tile"
        ).sortWithinPartitions("tile", "side")

    assignments = _assign_tiles(texts, config).join(
        texts.drop("n_shingles"), "text_key"
    )
    candidates = materialize(
        map_batches(
            partition_by_tile(assignments),
            partial(_filter_paired_rows, config),
            assignments.schema.toDDL(),
        )
    )
    return partition_by_tile(
        candidates.join(
            fetch_texts(docs, candidates).select("text_key", sanitized_text()),
            "text_key",
        )
    )


def _compute_text_signatures(config: SimilarityConfig, batches: Batches) -> Batches:
    for batch in split_batches(batches):
        shingles, bounds = hash_shingles(batch["text"], config.shingle_words)
        signatures = compute_signatures(shingles, bounds, config.n_hashes)
        packed = to_arrow_array(
            signatures, np.arange(len(batch) + 1) * signatures[0].nbytes, pa.binary()
        )
        columns = {"n_shingles": np.diff(bounds), "signature": packed}
        yield pa.record_batch(
            {"text_key": batch["text_key"], "doc_id": batch["doc_id"], **columns}
        )


def _generate_candidate_pairs(
    tiles: pa.RecordBatch, config: SimilarityConfig
) -> Iterator[np.ndarray]:
    """Yield row index pairs that first match in their tile's band and pass pruning, ordered by the first index."""
    tile, side, band = (tiles[name].to_numpy() for name in ("tile", "side", "band"))
    signatures = (
        as_utf8_buffer(tiles["signature"])
        .data.view(SIGNATURE_TYPE)
        .reshape(len(tiles), -1)
    )
    bands = signatures.view(f"S{config.band_width * SIGNATURE_TYPE.itemsize}")
    band_ids = np.unique(bands, return_inverse=True)[1].reshape(bands.shape).T.copy()

    row_idx = np.arange(len(tiles))
    tile_end = np.searchsorted(tile, tile, side="right")
    upper_start = np.searchsorted(3 * tile_end + side, 3 * tile_end + _UPPER)
    first_candidate = np.choose(side, [row_idx + 1, upper_start, tile_end])
    n_candidates = tile_end - first_candidate
    for chunk in slice_by_weight(n_candidates, _PAIR_BATCH_SIZE):
        pairs = np.stack(
            [
                np.repeat(row_idx[chunk], n_candidates[chunk]),
                concat_ranges(first_candidate[chunk], n_candidates[chunk]),
            ]
        )
        for earlier_band in range(band[chunk].max()):
            already_matched = (band[pairs[0]] > earlier_band) & (
                band_ids[earlier_band, pairs[0]] == band_ids[earlier_band, pairs[1]]
            )
            pairs = pairs[:, ~already_matched]
        yield prune_candidate_pairs(signatures, pairs, config)


def _filter_paired_rows(config: SimilarityConfig, batches: Batches) -> Batches:
    for tiles in rebatch_by_key(batches, "tile"):
        is_paired = np.zeros(len(tiles), bool)
        for pairs in _generate_candidate_pairs(tiles, config):
            is_paired[pairs] = True
        yield tiles.filter(is_paired)


def _verify_candidate_pairs(
    tiles: pa.RecordBatch, config: SimilarityConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the candidate pairs whose exact Jaccard similarity meets the threshold, with their similarities."""
    shingle_sets = []
    for batch in split_batches(iter([tiles])):
        shingles, bounds = hash_shingles(batch["text"], config.shingle_words)
        shingle_sets += [
            _sorted_unique(shingles[start:stop]) for start, stop in pairwise(bounds)
        ]
    set_sizes = np.array([len(shingles) for shingles in shingle_sets])
    for pairs in _generate_candidate_pairs(tiles, config):
        intersection_sizes = np.zeros(pairs.shape[1], np.int64)
        for start, stop in pairwise(
            np.flatnonzero(np.diff(pairs[0], prepend=-1, append=-1))
        ):
            left_shingles, right_idx = (
                shingle_sets[pairs[0, start]],
                pairs[1, start:stop],
            )
            right_shingles = np.concatenate([shingle_sets[idx] for idx in right_idx])
            is_shared = (
                left_shingles.take(
                    np.searchsorted(left_shingles, right_shingles), mode="clip"
                )
                == right_shingles
            )
            intersection_sizes[start:stop] = np.add.reduceat(
                is_shared, offsets(set_sizes[right_idx])[:-1]
            )
        jaccard = intersection_sizes / (
            set_sizes[pairs].sum(axis=0) - intersection_sizes
        )
        is_similar = jaccard >= config.threshold
        yield pairs[:, is_similar], jaccard[is_similar]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[np.append(True, sorted_values[1:] != sorted_values[:-1])]


def _emit_edges(config: SimilarityConfig, batches: Batches) -> Batches:
    for tiles in rebatch_by_key(batches, "tile"):
        for pairs, jaccard in _verify_candidate_pairs(tiles, config):
            left_ids, right_ids = (tiles["doc_id"].take(row_idx) for row_idx in pairs)
            yield pa.record_batch(
                {"one": left_ids, "other": right_ids, "jaccard": jaccard}
            )


def _aggregate_edges(config: SimilarityConfig, batches: Batches) -> Batches:
    """Aggregate a tile's edges into one row per text, with its count of linked rows and its union-find root."""
    for tiles in rebatch_by_key(batches, "tile"):
        copies = tiles["copies"].to_numpy()
        n_links = np.zeros(len(tiles), np.int64)
        root = np.arange(len(tiles))
        for pairs, _ in _verify_candidate_pairs(tiles, config):
            np.add.at(n_links, pairs.ravel(), copies[pairs[::-1]].ravel())
            while (root[pairs[0]] != root[pairs[1]]).any():
                np.minimum.at(root, root[pairs].max(axis=0), root[pairs].min(axis=0))
                while (root[root] != root).any():
                    root = root[root]
        keys = tiles["text_key"]
        yield pa.record_batch(
            {"text_key": keys, "root": keys.take(root), "links": n_links}
        ).filter(n_links > 0)
