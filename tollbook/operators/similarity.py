"""Similarity self-joins that avoid comparing all pairs.

Equal values are first deduplicated into one item, so even a very frequent value is compared only once.
Each item gets a few signatures (blocking keys), chosen so that similar values share one, and only items
with a common signature are compared. Matching items are then expanded back to row pairs.
"""

from collections.abc import Callable
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    concat,
    encode,
    explode,
    flatten,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    sequence,
    substring,
    to_json,
    transform,
    unhex,
    xxhash64,
)

from tollbook.operators.columns import union_by_name
from tollbook.operators.joins import join_many_to_many
from tollbook.session import materialize, shuffle_partitions

_ITEMS_PER_TASK = 5000
_BYTES_PER_CODE_POINT = 4


def fingerprint(value: Column) -> Column:
    """Return a 128-bit digest to shuffle in place of a struct of any size. Null input returns null."""
    return unhex(md5(to_json(value)))


def one_edit_signatures(text: Column, *context: Column, max_gaps: int = 4096) -> Column:
    """Return signatures such that non-empty texts within edit distance 1 and with equal ``context`` share one.

    Each signature hashes the text around one gap, which represents a substituted or inserted code point.
    Texts longer than ``max_gaps`` code points use wider gaps to keep the cost linear in their length.
    This can add false positives but no false negatives.
    """

    def build_signatures(utf32: Column, n_inserted: int) -> Column:
        size = length(utf32) + n_inserted * _BYTES_PER_CODE_POINT
        gap_width = _BYTES_PER_CODE_POINT * ceil(
            size / (_BYTES_PER_CODE_POINT * max_gaps)
        ).cast("int")

        def hash_around_gap(gap_start: Column) -> Column:
            tail_len = size - gap_start - gap_width
            return xxhash64(
                *context,
                size,
                substring(utf32, 1, gap_start),
                substring(utf32, -tail_len, tail_len),
            )

        return transform(sequence(lit(0), size - 1, gap_width), hash_around_gap)

    # Encode once as fixed-width UTF-32 so the text can be sliced at any offset without scanning it.
    encoded = array(encode(text, "UTF-32"))
    return flatten(
        transform(
            encoded, lambda x: concat(build_signatures(x, 0), build_signatures(x, 1))
        )
    )


def minhash_signatures(
    shingles: Column, context: Column, bands: int, hashes_per_band: int
) -> Column:
    """Return the MinHash LSH signatures of a non-empty set, one per band.

    Two sets with Jaccard similarity ``s`` and equal ``context`` share a signature with probability
    ``1 - (1 - s ** hashes_per_band) ** bands``.
    """
    # Multiplying by an odd number, with overflow, permutes the 64-bit shingle hashes.
    multipliers = (
        np.random.default_rng(seed=0).integers(2**63, size=bands * hashes_per_band) | 1
    )

    # Nested so that it is pickled by value and executors don't need this package installed.
    @arrow_udf("array<bigint>")
    def compute_signatures(hash_sets: pa.Array) -> pa.Array:
        hashes = hash_sets.flatten().to_numpy()
        offsets = hash_sets.offsets.to_numpy()[:-1] - hash_sets.offsets[0].as_py()
        signatures = np.zeros((bands, len(hash_sets)), dtype=np.int64)
        for band, multiplier in zip(cycle(range(bands)), multipliers):
            signatures[band] ^= np.minimum.reduceat(hashes * multiplier, offsets)
        return pa.ListArray.from_arrays(
            np.arange(0, signatures.size + 1, bands), signatures.T.ravel()
        )

    return compute_signatures(
        transform(shingles, lambda shingle: xxhash64(context, shingle))
    )


def find_similar_pairs(
    df: DataFrame, signatures: Column, score: Column, accept: Callable[[Column], Column]
) -> DataFrame:
    """Return the row pairs whose values are equal or share a signature, and whose score satisfies ``accept``.

    ``df`` has a unique ``member`` and a struct ``value``. ``signatures`` is an array computed from
    ``value``, and ``score`` is computed from ``value_a`` and ``value_b``. The result has each pair once,
    as ``member_a < member_b``, with its ``score`` and the ``value`` of one of the two members.
    """
    members = materialize(
        df.select("member", "value", fingerprint(col("value")).alias("item"))
    )
    items = materialize(
        members.groupBy("item", "value")
        .count()
        .withColumn("no", monotonically_increasing_id())
    )
    exact_duplicates = items.filter("count > 1").selectExpr("no AS no_a", "no AS no_b")
    pairs = union_by_name([exact_duplicates, _find_candidate_pairs(items, signatures)])
    for side in "ab":
        pairs = pairs.join(
            items.toDF(*[f"{name}_{side}" for name in items.columns]), f"no_{side}"
        )
    scored = pairs.select(
        "item_a", "item_b", col("value_a").alias("value"), score.alias("score")
    )
    return _expand_to_member_pairs(
        materialize(scored.filter(accept(col("score")))), members
    )


def _find_candidate_pairs(items: DataFrame, signatures: Column) -> DataFrame:
    # Items are much smaller than their signatures, so size-based partitioning would give too little parallelism.
    repartitioned = items.repartition(
        min(
            items.count() // _ITEMS_PER_TASK + 1, shuffle_partitions(items.sparkSession)
        ),
        "no",
    )
    item_signatures = materialize(
        repartitioned.select("no", explode(signatures).alias("signature"))
    )
    # Most signatures belong to a single item; drop those before the more expensive self-join.
    shared_signatures = materialize(
        item_signatures.groupBy("signature")
        .count()
        .filter("count > 1")
        .select("signature")
    )
    item_signatures = materialize(item_signatures.join(shared_signatures, "signature"))
    left, right = (
        item_signatures.withColumnRenamed("no", f"no_{side}") for side in "ab"
    )
    pairs = join_many_to_many(left, right, ["signature"], ["no_a"], ["no_b"])
    return pairs.filter("no_a < no_b").select("no_a", "no_b").distinct()


def _expand_to_member_pairs(matches: DataFrame, members: DataFrame) -> DataFrame:
    pairs = matches
    for side in "ab":
        side_members = members.selectExpr(
            f"item AS item_{side}", f"member AS holder_{side}"
        )
        pairs = join_many_to_many(
            side_members,
            pairs,
            [f"item_{side}"],
            [f"holder_{side}"],
            pairs.drop("value").columns,
        )
    return pairs.filter("item_a != item_b OR holder_a < holder_b").selectExpr(
        "least(holder_a, holder_b) AS member_a",
        "greatest(holder_a, holder_b) AS member_b",
        "value",
        "score",
    )
