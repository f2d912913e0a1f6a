"""Reconciliation totals for verifying that no data is lost between the feeds and the report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tollbook.schemas import (
    AMOUNT_SUM_TYPE,
    FACT_PHONE,
    FACT_REVENUE_SUM_TYPE,
    PHONE,
    WEEK,
)


def revenue_by_outcome(assessed_weeks: DataFrame) -> DataFrame:
    """Aggregate event count, phone count and revenue by week and outcome. The totals cover all labelled usage."""
    return assessed_weeks.groupBy(WEEK, "outcome").agg(
        F.sum("event_count").alias("event_count"),
        count("*").alias("phone_count"),
        F.sum("total_revenue").cast(AMOUNT_SUM_TYPE).alias("revenue"),
    )


def rows_per_subscriber(
    audit: DataFrame, dimension: DataFrame, fact: DataFrame
) -> DataFrame:
    """Return stored row counts and revenue per subscriber, to help detect stale or duplicate rows."""
    audit_counts = audit.groupBy(PHONE).agg(
        count("*").alias("audit_rows"),
        count_if("is_master_record").alias("master_rows"),
    )
    fact_totals = fact.groupBy(col(FACT_PHONE).alias(PHONE)).agg(
        count("*").alias("fact_rows"),
        F.sum("total_revenue").cast(FACT_REVENUE_SUM_TYPE).alias("fact_revenue"),
    )
    subscribers = dimension.select(PHONE, "source_system_name")
    return (
        subscribers.join(audit_counts, PHONE, "left")
        .join(fact_totals, PHONE, "left")
        .fillna(0)
    )


def subscriber_totals(
    audit: DataFrame, dimension: DataFrame, fact: DataFrame
) -> DataFrame:
    """Return each master record with its phone's audit record count, fact row count and fact totals (0 if none)."""
    audit_counts = audit.groupBy(PHONE).agg(count("*").alias("record_count"))
    fact_totals = fact.groupBy(col(FACT_PHONE).alias(PHONE)).agg(
        count("*").alias("fact_rows"),
        F.sum("total_revenue").cast(FACT_REVENUE_SUM_TYPE).alias("total_revenue"),
        F.sum("total_call_count").alias("total_call_count"),
        F.sum("total_sms_count").alias("total_sms_count"),
    )
    return (
        dimension.join(audit_counts, PHONE, "left")
        .join(fact_totals, PHONE, "left")
        .fillna(0)
    )
