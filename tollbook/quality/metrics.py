"""Input, output and dropped row counts for each stage, as rows of ``metric`` and ``row_count``."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from tollbook.rules import DEFAULT_PRIORITIES


def subscriber_counts(
    records: DataFrame, expected_sources: Iterable[str] = tuple(DEFAULT_PRIORITIES)
) -> DataFrame:
    """Count records per source system and in total, reporting 0 for any of ``expected_sources`` with no records."""
    metric_names = explode(
        lit([*(f"rows_{source.lower()}" for source in expected_sources), "audit_rows"])
    )
    zero_counts = records.sparkSession.range(1, numPartitions=1).select(
        metric_names.alias("metric"), lit(0).alias("row_count")
    )
    increments = records.selectExpr(
        "explode(array('rows_' || lower(source_system_name), 'audit_rows'))", "1"
    )
    return (
        zero_counts.union(increments)
        .groupBy("metric")
        .agg(F.sum("row_count").alias("row_count"))
    )


def dimension_counts(dimension: DataFrame) -> DataFrame:
    """Count the rows in the dimension."""
    return _aggregate_metrics(dimension, dimension_rows="count(*)")


def usage_counts(assessed_weeks: DataFrame) -> DataFrame:
    """Count rows at each stage from raw usage to the fact table."""
    return _aggregate_metrics(
        assessed_weeks,
        usage_rows="sum(input_rows)",
        undated_events="sum(input_rows) FILTER (WHERE outcome = 'undated')",
        defaulted_revenues="sum(defaulted_rows)",
        labelled_rows="sum(event_count)",
        phone_weeks="count_if(outcome != 'undated')",
        weeks_at_threshold="count_if(outcome NOT IN ('undated', 'below_threshold'))",
        unknown_phone_weeks="count_if(outcome = 'unknown_phone')",
        fact_rows="count_if(outcome = 'reported')",
    )


def _aggregate_metrics(df: DataFrame, **aggregates: str) -> DataFrame:
    totals = df.selectExpr(
        *[f"coalesce({sql}, 0) AS {metric}" for metric, sql in aggregates.items()]
    )
    return totals.unpivot([], list(aggregates), "metric", "row_count")
