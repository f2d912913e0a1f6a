"""Key texts by content hash and join per-text attributes back to their documents.

Keying by text rather than by ``doc_id`` processes each group of duplicates only once, and is unaffected by null or
duplicate ids.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    first,
    isnull,
    lit,
    sha2,
    substring,
    unhex,
)

from tollbook.operators.joins import fits_broadcast, join_broadcast_or_salted


def text_key() -> Column:
    """Return the first 128 bits of the SHA-256 of ``text`` as ``text_key``, or null if the text is null."""
    return substring(unhex(sha2("text", 256)), 1, 16).alias("text_key")


def join_by_text_key(docs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join ``docs`` to ``lookup``, a materialized table with one row per ``text_key``.

    The documents are not shuffled if ``lookup`` is under the broadcast threshold. Otherwise they are shuffled once,
    with salting to spread duplicate texts across tasks.
    """
    added_columns = [name for name in lookup.columns if name != "text_key"]
    base_df = docs.drop(*added_columns)
    # Temporary aliases prevent name collisions between the caller's columns and the join's.
    aliases = [
        name if name.lower() in ("doc_id", "text") else _temp_column_name()
        for name in base_df.columns
    ]
    keyed = base_df.toDF(*aliases).select("*", text_key())
    joined = join_broadcast_or_salted(
        keyed, lookup, ["text_key"], spread_by=["doc_id"], how="left"
    )
    return joined.select(*aliases, *added_columns).toDF(
        *base_df.columns, *added_columns
    )


def exclude_texts(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows whose text key is not in ``excluded_keys``, a materialized table of distinct keys."""
    flag_column = _temp_column_name()
    flagged = join_by_text_key(
        docs, excluded_keys.select("text_key", lit(True).alias(flag_column))
    )
    return flagged.filter(isnull(flag_column)).drop(flag_column)


def fetch_texts(docs: DataFrame, requested_keys: DataFrame) -> DataFrame:
    """Return one row of ``text_key`` and ``text`` per distinct key in the materialized table ``requested_keys``.

    If the keys are under the broadcast threshold, only matching texts are shuffled. Otherwise each task deduplicates
    map-side, and one shuffle serves the deduplication, the key filter and the caller's next join on ``text_key``.
    """
    # With a nullable join key, Spark would hash every text a second time for the null check.
    keyed = docs.select(coalesce(text_key(), lit(b"")).alias("text_key"), "text")
    keys = requested_keys.select("text_key").distinct()
    if fits_broadcast(keys):
        return keyed.join(broadcast(keys), "text_key").distinct()
    return (
        keyed.groupBy("text_key")
        .agg(first("text").alias("text"))
        .join(keys, "text_key")
    )


def _temp_column_name() -> str:
    return f"c{uuid.uuid4().hex[:12]}"
