"""Repartitioning helpers that limit how much data each task sorts or hashes."""

from pyspark.sql import Column, DataFrame

from tollbook.session import shuffle_partitions


def repartition_without_coalescing(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` into the session's full shuffle partition count, preventing AQE coalescing.

    AQE coalesces partitions by compressed size, but a sort or hash table needs many times that much memory.
    """
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)
