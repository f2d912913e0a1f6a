"""Data lineage from fact rows to their source records and files."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tollbook.operators.joins import join_salted
from tollbook.rules import DEFAULT_RULES, DEFAULT_THRESHOLD, Rules
from tollbook.schemas import FACT_PHONE, PHONE, REVENUE, WEEK
from tollbook.subscribers.cleaning import clean_records
from tollbook.subscribers.mastering import add_audit_columns
from tollbook.usage.qualification import is_qualifying_week, meets_threshold

_RAW_COLUMN_MAPPING = {
    "raw_phone": PHONE,
    "raw_activation_date": "sim_activation_date",
    "raw_region": "region",
}


def trace_source_records(
    fact: DataFrame, staged: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Join each fact row to all subscriber records for its phone number, master or not, including their raw values."""
    with_raw_columns = staged.withColumns(
        {raw_name: col(name) for raw_name, name in _RAW_COLUMN_MAPPING.items()}
    )
    lineage_columns = [
        "unique_id",
        "source_system_name",
        "uniqueid",
        "is_master_record",
        *_RAW_COLUMN_MAPPING,
    ]
    records = add_audit_columns(
        clean_records(with_raw_columns, rules.priorities)
    ).select(PHONE, *lineage_columns)
    fact_keys = fact.select("fact_id", col(FACT_PHONE).alias(PHONE), "reporting_date")
    return join_salted(records, fact_keys, [PHONE], spread_by=["unique_id"]).select(
        *fact_keys.columns, *lineage_columns
    )


def trace_source_files(
    dated_labelled_events: DataFrame,
    dimension: DataFrame,
    threshold: Decimal = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Break down each qualifying week's revenue by usage file, flagging files it needs to qualify as ``is_decisive``.

    Events are pre-aggregated, so a window partition has at most one row per file, even for a hot key like a gateway.
    """
    file_totals = dated_labelled_events.groupBy(PHONE, WEEK, "file_name").agg(
        count("*").alias("event_count"),
        F.sum(REVENUE).alias("file_revenue"),
        F.min("record_id").alias("first_record_id"),
        F.max("record_id").alias("last_record_id"),
    )
    weekly_revenue = F.sum("file_revenue").over(Window.partitionBy(PHONE, WEEK))
    return (
        file_totals.join(dimension.select(PHONE), PHONE)
        .withColumn("total_revenue", weekly_revenue)
        .filter(is_qualifying_week(threshold))
        .withColumn(
            "is_decisive", ~meets_threshold(threshold, "total_revenue - file_revenue")
        )
        .withColumnRenamed(WEEK, "reporting_date")
        .drop("total_revenue")
    )
