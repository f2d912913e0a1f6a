"""Exact row numbering without a window over an entire table or group.

``row_number()`` sends each window partition to a single task. Instead, these functions range-partition
the data, number the rows within each partition, and compute offsets from the cumulative partition sizes.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
)

from tollbook.operators.joins import join_null_safe
from tollbook.session import checkpoint_preserving_order

_PARTITION_ID = "_slice"
_MONOTONIC_ID = "_tick"
# monotonically_increasing_id() stores the row index within the partition in its lower 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


def row_index_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)


def _sort_into_partitions(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    index_columns = {
        _PARTITION_ID: spark_partition_id(),
        _MONOTONIC_ID: row_index_in_partition(),
    }
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return checkpoint_preserving_order(sorted_df.withColumns(index_columns))


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, first: int = 1
) -> DataFrame:
    """Sort by ``order_by`` and prepend a gapless BIGINT row number starting at ``first``.

    ``order_by`` must uniquely identify each row for the numbering to be deterministic.
    """
    sorted_df = _sort_into_partitions(df, order_by)
    sizes = dict(sorted_df.groupBy(_PARTITION_ID).count().collect())
    offsets = accumulate(
        (sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))),
        initial=first,
    )
    row_number = lit(list(offsets))[col(_PARTITION_ID)] + col(_MONOTONIC_ID)
    return sorted_df.select(row_number.alias(output_col), *df.columns)


def rank_in_groups(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    from_first: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add each row's one-based ``position`` in its group and the ``group_size``, for groups of any size.

    ``from_first`` maps output column names to expressions evaluated on the group's first row. Null is
    treated as a regular group key. ``order_by`` must uniquely identify each row within a group.
    """
    from_first = from_first or {}
    sorted_df = _sort_into_partitions(df, [*group_by, *order_by])
    partition_stats = sorted_df.groupBy(*group_by, _PARTITION_ID).agg(
        count("*").alias("piece_size"),
        F.min(_MONOTONIC_ID).alias("first_tick"),
        *[min_by(expr, _MONOTONIC_ID).alias(name) for name, expr in from_first.items()],
    )
    group_window = Window.partitionBy(*group_by)
    cumulative_window = group_window.orderBy(_PARTITION_ID)
    preceding_rows = F.sum("piece_size").over(cumulative_window) - col("piece_size")
    offsets = partition_stats.select(
        *group_by,
        _PARTITION_ID,
        (preceding_rows + 1 - col("first_tick")).alias("_offset"),
        F.sum("piece_size").over(group_window).alias("group_size"),
        *[F.first(name).over(cumulative_window).alias(name) for name in from_first],
    )
    return (
        join_null_safe(sorted_df, offsets, [*group_by, _PARTITION_ID])
        .withColumn("position", col(_MONOTONIC_ID) + col("_offset"))
        .drop(_PARTITION_ID, _MONOTONIC_ID, "_offset")
    )
