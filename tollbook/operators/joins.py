"""Skew-resistant joins that keep a hot key from overloading a single task.

Salts are deterministic hashes of row values, never random numbers, so a retried task sends every row
to the same partition as the original attempt.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tollbook.session import shuffle_partitions

BROADCAST_LIMIT_SETTING = "spark.tollbook.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
LOOKUP_SALT_BUCKETS = 64

_SALT = "_salt"


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def fits_broadcast(df: DataFrame) -> bool:
    """Measure whether ``rows``, written as JSON, stay within ``spark.tollbook.broadcastLimitBytes``."""
    size_bytes = df.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()[0]
    return size_bytes <= broadcast_limit(df.sparkSession)


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join a large table or stream to a much smaller lookup table that is cheap to read.

    The lookup is broadcast if its measured size is within the limit. Otherwise it is replicated to every
    salt bucket, and the rows of each key are distributed across the buckets.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(on), how)
    salted = df.withColumn(_SALT, pmod(F.hash(*df.columns), lit(LOOKUP_SALT_BUCKETS)))
    replicated = lookup.withColumn(
        _SALT, explode(sequence(lit(0), lit(LOOKUP_SALT_BUCKETS - 1)))
    )
    return salted.join(replicated.hint("merge"), [*on, _SALT], how).drop(_SALT)


def join_salted(
    df: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join two large tables, salting the join key to handle arbitrary skew in ``df``.

    ``spread_by`` names columns that distinguish rows with the same key; they are hashed into as many salt
    buckets as there are shuffle partitions. Each row of ``other`` is replicated only to the buckets its
    key uses, so a typical key needs only one or two copies. ``df`` is read twice.
    """
    n_buckets = shuffle_partitions(df.sparkSession)
    salted = df.withColumn(_SALT, pmod(xxhash64(*spread_by), lit(n_buckets)))
    replicated = salted.select(*on, _SALT).distinct().join(other, list(on))
    return salted.join(replicated, [*on, _SALT], how).drop(_SALT)


def join_many_to_many(
    df: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    other_spread_by: Sequence[str],
) -> DataFrame:
    """Inner-join tables that may both be skewed. Like :func:`join_salted`, but the replication step is also salted."""
    salted = df.withColumn(
        _SALT, pmod(xxhash64(*spread_by), lit(shuffle_partitions(df.sparkSession)))
    )
    salts_per_key = salted.groupBy(*on).agg(collect_set(_SALT).alias("_salts"))
    replicated = join_salted(other, salts_per_key, on, other_spread_by).withColumn(
        _SALT, explode("_salts")
    )
    return salted.join(replicated.drop("_salts"), [*on, _SALT]).drop(_SALT)


def join_broadcast_or_salted(
    df: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if ``other`` fits, otherwise :func:`join_salted`. ``other`` should be cheap to read."""
    if fits_broadcast(other):
        return df.join(broadcast(other), list(on), how)
    return join_salted(df, other, on, spread_by, how)


def join_null_safe(
    df: DataFrame, other: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join using null-safe equality. The join keys appear once in the result."""
    key_aliases = {key: f"_other_{key}" for key in on}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return df.join(other.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
