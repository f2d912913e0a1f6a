"""Detect duplicate usage and measure its impact on the campaign.

Two records are duplicates if their four raw fields are equal as strings.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    expr,
    lit,
    min_by,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from tollbook.functions.numbers import parse_amount
from tollbook.operators.columns import union_by_name
from tollbook.operators.joins import broadcast_limit
from tollbook.operators.partitioning import repartition_without_coalescing
from tollbook.rules import DEFAULT_RULES, Rules
from tollbook.schemas import AMOUNT_SUM_TYPE, PHONE, REVENUE, USAGE_FIELDS, WEEK
from tollbook.session import materialize
from tollbook.usage.cleaning import clean_events, label_events, filter_dated_events
from tollbook.usage.qualification import (
    is_qualifying_week,
    meets_threshold,
    stored_revenue,
)
from tollbook.usage.totals import extra_label_flag

_BROADCAST_BYTES_PER_WORD = 64


def find_resent_files(usage: DataFrame) -> DataFrame:
    """Count duplicates by file and original file. An event's original is the record with the lowest id.

    Only candidate duplicates are shuffled and compared as strings; other rows are just counted per file.
    Records are pre-aggregated by event and file before any window function, so even a heavily duplicated
    event contributes only one row per file to its window partition.
    """
    candidates = (
        _find_duplicate_candidates(usage)
        .groupBy("record_id", "file_name", *USAGE_FIELDS)
        .count()
    )
    event_file_counts = candidates.groupBy(*USAGE_FIELDS, "file_name").agg(
        count("*").alias("records"),
        F.min("record_id").alias("first_id"),
        F.sum("count").alias("compared_rows"),
    )
    original_file = min_by("file_name", "first_id").over(
        Window.partitionBy(*USAGE_FIELDS)
    )
    duplicate_count = expr("records - int(file_name = original_file)")
    file_pairs = (
        event_file_counts.withColumn("original_file", original_file)
        .groupBy("file_name", "original_file")
        .agg(
            F.sum(duplicate_count).alias("copy_count"),
            F.sum(
                when(duplicate_count > 0, duplicate_count * parse_amount(REVENUE))
            ).alias("copy_revenue"),
            F.sum("records").alias("records"),
            F.sum("compared_rows").alias("compared_rows"),
        )
    )
    file_row_counts = usage.groupBy("file_name").agg(count("*").alias("all_rows"))
    file_window = Window.partitionBy("file_name")
    non_candidate_count = F.sum("all_rows").over(file_window) - F.sum(
        "compared_rows"
    ).over(file_window)
    file_stats = union_by_name([file_pairs, file_row_counts]).withColumn(
        "lone_rows", non_candidate_count
    )
    return file_stats.selectExpr(
        "file_name",
        "original_file",
        "copy_count",
        f"CAST(coalesce(copy_revenue, 0) AS {AMOUNT_SUM_TYPE}) AS copy_revenue",
        "lone_rows + sum(records) OVER (PARTITION BY file_name) AS file_records",
        "lone_rows = 0 AND every(records = copy_count) OVER (PARTITION BY file_name) AS whole_file",
    ).filter("copy_count > 0")


def find_double_counted_weeks(
    usage: DataFrame,
    lookup: DataFrame,
    dimension: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find qualifying weeks that contain duplicate events, with their revenue before and after deduplication."""
    distinct_events = usage.groupBy(*USAGE_FIELDS).agg(count("*").alias("times"))
    events = label_events(
        filter_dated_events(clean_events(distinct_events, rules.decimal_comma)),
        lookup,
        extra_label_flag(),
    )
    weeks = events.groupBy(PHONE, WEEK).agg(
        expr(
            "sum(times - 1) FILTER (WHERE is_extra_label IS NOT TRUE) AS removed_rows"
        ),
        expr(f"sum(times * {REVENUE}) AS total_revenue"),
        expr(f"sum({REVENUE}) AS revenue_without_repeats"),
    )
    inflated = weeks.filter(
        (col("removed_rows") > 0) & is_qualifying_week(rules.threshold)
    ).join(dimension, PHONE)
    return inflated.select(
        PHONE,
        col(WEEK).alias("reporting_date"),
        "removed_rows",
        stored_revenue().alias("total_revenue"),
        "revenue_without_repeats",
        meets_threshold(rules.threshold, "revenue_without_repeats").alias(
            "still_qualifies"
        ),
    )


def _find_duplicate_candidates(usage: DataFrame) -> DataFrame:
    """Return all rows of duplicated events, plus some false positives. Only the event hashes are shuffled.

    Duplicate hashes form a Bloom filter sized to fit the broadcast limit. A saturated filter gives more false positives
    but never false negatives. Hashes are first counted per input partition to mitigate skew from frequent hashes.
    """
    hashed = usage.withColumn("digest", xxhash64(*USAGE_FIELDS))
    hashes = hashed.select("digest", spark_partition_id().alias("reader"))
    partial_counts = (
        repartition_without_coalescing(hashes, *hashes.columns)
        .groupBy(hashes.columns)
        .count()
        .drop("reader")
    )
    counts = (
        repartition_without_coalescing(partial_counts, "digest")
        .groupBy("digest")
        .agg(F.sum("count").alias("count"))
    )

    num_words = max(broadcast_limit(usage.sparkSession) // _BROADCAST_BYTES_PER_WORD, 1)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(digest, {shift}) & 63))"
        for shift in range(40, 64, 6)
    )
    bloom_columns = {
        "word_no": pmod("digest", lit(num_words)),
        "bits": expr(bitmask_sql),
    }
    bloom_filter = (
        counts.filter("count > 1")
        .withColumns(bloom_columns)
        .groupBy("word_no")
        .agg(bit_or("bits").alias("word"))
    )
    probed = hashed.withColumns(bloom_columns).join(
        broadcast(materialize(bloom_filter)), "word_no"
    )
    return probed.filter("word & bits = bits").select(usage.columns)
