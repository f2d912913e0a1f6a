"""Detect unknown phones in usage data with a blocked Bloom filter of known phones.

The filter is stored as a table of blocks of 64-bit words, with all of a phone's bits in a single word. It is
built and probed with standard aggregations and joins, so it has no size limit.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, count, expr, lit

from tollbook.operators.joins import fits_broadcast
from tollbook.schemas import PHONE, REVENUE, Table

PHONE_BLOOM_FILTER = Table(
    "known_phone_filter", "block_no BIGINT, words ARRAY<BIGINT>, block_count BIGINT"
)

# Four bytes per phone gives a false positive rate (unknown phones treated as known) of about 1 in 2,000.
_WORDS_PER_BLOCK = 32
_PHONES_PER_BLOCK = 64
_BITS_PER_PHONE = 8


def build_phone_bloom_filter(dimension: DataFrame) -> DataFrame:
    """Build the Bloom filter blocks for all phones in the subscriber dimension."""
    block_count = dimension.count() // _PHONES_PER_BLOCK + 1
    words = [
        expr(f"bit_or(if(word_no = {word_no}, bits, 0L))")
        for word_no in range(_WORDS_PER_BLOCK)
    ]
    blocks = (
        dimension.withColumns(_bloom_filter_position(block_count))
        .groupBy("block_no")
        .agg(array(*words).alias("words"))
    )
    return blocks.withColumn("block_count", lit(block_count))


def find_unknown_phones(events: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return exact usage totals for phones that are definitely not in the filter. Known phones are never returned.

    If the filter is small enough to broadcast, known phones' events are dropped before any shuffle.
    Otherwise, events are aggregated per phone before being joined to the filter.
    """
    position_cols = _bloom_filter_position(
        bloom_filter.agg(F.max("block_count")).first()[0] or 1
    )

    def exclude_known_phones(df: DataFrame, blocks: DataFrame) -> DataFrame:
        probed = df.withColumns(position_cols).join(blocks, "block_no", "left")
        return probed.filter("coalesce(words[word_no], 0) & bits != bits").select(
            df.columns
        )

    def aggregate_by_phone(df: DataFrame) -> DataFrame:
        return df.groupBy(PHONE).agg(
            count("*").alias("event_count"), F.sum(REVENUE).alias("revenue")
        )

    if fits_broadcast(bloom_filter):
        return aggregate_by_phone(exclude_known_phones(events, broadcast(bloom_filter)))
    return exclude_known_phones(aggregate_by_phone(events), bloom_filter)


def _bloom_filter_position(block_count: int) -> dict[str, Column]:
    """Derive a phone's block, word and bitmask from three hashes. Each 6-bit slice of the third selects one of 64 bits."""
    bit_positions = (
        f"int(shiftright(xxhash64({PHONE}, 2), {6 * index}) & 63)"
        for index in range(_BITS_PER_PHONE)
    )
    return {
        "block_no": expr(f"pmod(xxhash64({PHONE}, 0), {block_count})"),
        "word_no": expr(f"int(pmod(xxhash64({PHONE}, 1), {_WORDS_PER_BLOCK}))"),
        "bits": expr(
            " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
        ),
    }
