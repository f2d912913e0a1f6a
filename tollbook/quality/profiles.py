"""Profile the raw feeds to detect bad data before it affects the weekly totals."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, expr, lit, shiftright, to_date

from tollbook.functions.numbers import safe_divide
from tollbook.functions.phones import normalize_phone
from tollbook.operators.columns import union_by_name
from tollbook.rules import SOURCE_SYSTEMS, TYPICAL_DELAY_DAYS
from tollbook.schemas import PHONE, SUBSCRIBER_FIELDS, TYPE_ID


def profile_phone_formats(phones_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Return the distinct raw phone numbers in each single-column table, with their normalized form and frequency."""
    raw_phones = union_by_name(
        df.toDF("raw_phone").fillna("").withColumn("table_name", lit(name))
        for name, df in phones_by_table.items()
    )
    phone_counts = (
        raw_phones.groupBy("table_name", "raw_phone")
        .count()
        .withColumn(PHONE, normalize_phone("raw_phone"))
    )
    return phone_counts.selectExpr(
        "table_name",
        "raw_phone",
        PHONE,
        f"length({PHONE}) = 10 AS is_ten_digits",
        "count AS row_count",
    )


def profile_columns(raw_subscribers: DataFrame) -> DataFrame:
    """Compute null, empty and distinct counts, max length and most frequent value per source and string column."""
    key_columns = ["source_system_name", "column_name"]
    unpivoted = raw_subscribers.unpivot(
        "source_system_name", list(SUBSCRIBER_FIELDS), "column_name", "value"
    )
    frequencies = unpivoted.groupBy(*key_columns, "value").agg(
        count("*").alias("times")
    )
    profiles = frequencies.groupBy(key_columns).agg(
        expr("sum(times) AS row_count"),
        expr("sum(times) FILTER (WHERE value IS NULL) AS null_count"),
        expr("sum(times) FILTER (WHERE value = '') AS empty_count"),
        expr("count(value) AS distinct_count"),
        expr("max(length(value)) AS max_length"),
        expr(
            "min_by(value, struct(-times, value)) FILTER (WHERE value != '') AS top_value"
        ),
        expr("max(times) FILTER (WHERE value != '') AS top_count"),
    )
    row_literals = [
        f"('{source.name}', '{name}')"
        for source in SOURCE_SYSTEMS
        for name in source.columns.values()
    ]
    declared_columns = raw_subscribers.sparkSession.sql(
        f"VALUES {', '.join(row_literals)}"
    ).toDF(*key_columns)
    count_columns = [name for name in profiles.columns if name.endswith("_count")]
    return declared_columns.join(profiles, key_columns, "left").fillna(
        0, subset=count_columns
    )


def profile_usage_files(events: DataFrame) -> DataFrame:
    """Count duplicate, malformed and late-arriving rows per usage file, from the cleaned events.

    Distinct record ids are counted exactly with bitmaps. Ids within a file are clustered, so each
    shuffled row covers up to 64 of them.
    """
    quality_checks = {
        "undated_rows": "event_time IS NULL",
        "untyped_rows": f"{TYPE_ID} IS NULL",
        "defaulted_rows": "revenue_defaulted",
        "odd_phone_rows": f"length({PHONE}) != 10",
        "late_rows": f"delay_days > {TYPICAL_DELAY_DAYS}",
    }
    events_with_delay = events.withColumn(
        "delay_days", datediff(to_date("received_at"), to_date("event_time"))
    )
    id_buckets = events_with_delay.groupBy("file_name", shiftright("record_id", 6)).agg(
        expr("count(*) AS row_count"),
        expr("bit_count(bit_or(shiftleft(1L, int(record_id & 63)))) AS records"),
        expr("max(delay_days) AS max_delay_days"),
        *[
            expr(f"count_if({condition}) AS {metric}")
            for metric, condition in quality_checks.items()
        ],
    )
    file_stats = id_buckets.groupBy("file_name").agg(
        expr("sum(row_count) AS row_count"),
        expr("sum(row_count - records) AS repeated_rows"),
        *[F.sum(metric).alias(metric) for metric in quality_checks],
        expr("max(max_delay_days) AS max_delay_days"),
    )
    return file_stats.withColumn(
        "defaulted_share", safe_divide("defaulted_rows", "row_count")
    )
