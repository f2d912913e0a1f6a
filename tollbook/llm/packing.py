"""Pack documents into fixed-length training sequences, splitting only those that exceed the sequence length.

Pieces of equal length are interchangeable, so the plan is built from a small length histogram computed in Spark. Each
piece is then placed by its rank among pieces of the same length. Packing is global and independent of partitioning.
"""

from collections import Counter
from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from tollbook.llm.packing_plan import PackingPattern, plan_sequences
from tollbook.llm.tasks import (
    Batches,
    map_batches,
    offsets,
    concat_ranges,
    sanitized_text,
    split_batches,
)
from tollbook.llm.tokenization import Encoder
from tollbook.llm.words import to_arrow_array
from tollbook.operators.joins import join_lookup
from tollbook.operators.ranking import number_rows
from tollbook.session import materialize

_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


def tokenize_and_split(docs: DataFrame, encode: Encoder, capacity: int) -> DataFrame:
    """Tokenize each row's full text and split it into pieces of ``capacity`` tokens; the last may be shorter.

    Returns ``doc_id``, 0-based ``piece``, ``start`` within the document, ``length``, and ``ids`` as little-endian
    32-bit integers. Null text is treated as empty and yields only the EOS token. Each row is a separate document,
    regardless of ``doc_id``. Other columns are dropped.
    """
    texts = docs.select(col("doc_id").cast("long"), sanitized_text())
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(texts, partial(_split_batches, encode, capacity), schema)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add a ``sequence_id`` and a contiguous ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Every row, including duplicates, gets a unique position. Pieces of equal length are assigned in ``doc_id`` and
    ``piece`` order. Rows whose length is null or not between 1 and ``capacity`` get nulls.
    Other columns are preserved unless an added column has the same name. Empty input gives empty output.
    """
    source_df = materialize(
        pieces.select(
            monotonically_increasing_id().alias("row_id"), struct("*").alias("row")
        )
    )
    # Rank only the key columns, so the payload columns are shuffled at most once.
    valid_df = source_df.select(
        "row_id", "row.length", "row.doc_id", "row.piece"
    ).filter(f"length BETWEEN 1 AND {capacity}")
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in valid_df.groupBy("length").count().collect():
        counts[length] = count
    placements = _build_placements(plan_sequences(counts), counts)

    # Bucketed range join: with one bucket per placement, a piece joins two placements on average, regardless of skew.
    bucket_size = int(counts.sum()) // max(len(placements), 1) + 1
    bucket_expr = f"explode(sequence(first_rank DIV {bucket_size}, (end_rank - 1) DIV {bucket_size})) AS zone"
    ranked_df = number_rows(
        valid_df, ["length", "doc_id", "piece", "row_id"], "rank", first=0
    )
    joined_df = join_lookup(
        ranked_df.selectExpr("row_id", "rank", f"rank DIV {bucket_size} AS zone"),
        pieces.sparkSession.createDataFrame(placements).selectExpr("*", bucket_expr),
        ["zone"],
    )
    assignments = joined_df.filter("rank >= first_rank AND rank < end_rank").selectExpr(
        "row_id",
        "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
        "first_offset + (rank - first_rank) % copies * length AS offset",
    )
    row = (
        col("row")
        .withField("sequence_id", col("sequence_id"))
        .withField("offset", col("offset"))
    )
    return (
        source_df.join(assignments, "row_id", "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build one training example per ``sequence_id``, with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = (
        packed.dropna(subset="sequence_id").groupBy("sequence_id").agg(sorted_pieces)
    )
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _split_batches(encode: Encoder, capacity: int, batches: Batches) -> Batches:
    for batch in split_batches(batches):
        ids, bounds = encode(batch["text"])
        n_tokens = np.diff(bounds)
        n_pieces = -(-n_tokens // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), n_pieces)
        piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        lengths = np.minimum(n_tokens[doc_indices] - piece_indices * capacity, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": lengths,
                "ids": to_arrow_array(
                    ids, ids.itemsize * offsets(lengths), pa.binary()
                ),
            }
        )


def _build_placements(plan: Iterable[PackingPattern], counts: np.ndarray) -> pa.Table:
    """Map each length in each pattern to a range of piece ranks, where pieces are ranked by length."""
    rank_offsets = offsets(counts)
    assigned_counts = Counter()
    rows, sequence_id = [], 0
    for pieces, repeats in plan:
        offset = 0
        for length, copies in pieces.items():
            first_rank = rank_offsets[length] + assigned_counts[length]
            rows.append(
                (
                    length,
                    first_rank,
                    first_rank + copies * repeats,
                    copies,
                    sequence_id,
                    offset,
                )
            )
            assigned_counts[length] += copies * repeats
            offset += copies * length
        sequence_id += repeats
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T),
        names=_PLACEMENT_COLUMNS,
    )
