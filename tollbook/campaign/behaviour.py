"""Subscriber usage behaviour. Events are always pre-aggregated per phone before joining to the dimension."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    spark_partition_id,
    when,
)

from tollbook.functions.dates import age_in_years
from tollbook.operators.partitioning import repartition_without_coalescing
from tollbook.rules import DEFAULT_THRESHOLD
from tollbook.schemas import AMOUNT_SUM_TYPE, PHONE, REVENUE, TYPE_ID, WEEK
from tollbook.usage.cleaning import label_events
from tollbook.usage.qualification import is_qualifying_week
from tollbook.usage.totals import usage_measures

_COUNT_COLUMNS = ("event_count", "total_call_count", "total_sms_count")


def build_subscriber_profiles(
    dated_labelled_events_df: DataFrame,
    dimension_df: DataFrame,
    threshold: Decimal = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return one row of usage and campaign metrics per subscriber, with zeros for inactive subscribers.

    Grouping sets aggregate each phone's events by week and by type in a single pass. Active days per week are
    counted with a seven-bit mask.

    Map-side aggregation would hold nearly one group per event, so events are repartitioned by phone first.
    The key is salted with the input partition ID, which keeps hot keys such as gateways as widely distributed
    as they were in the input.
    """
    salted_df = repartition_without_coalescing(
        dated_labelled_events_df.withColumn("reader", spark_partition_id()),
        PHONE,
        "reader",
    )
    grouped_df = salted_df.groupingSets(
        [[PHONE, WEEK], [PHONE, TYPE_ID]], PHONE, WEEK, TYPE_ID
    ).agg(
        *usage_measures(),
        expr("bit_count(bit_or(shiftleft(1, weekday(event_date)))) AS active_days"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )
    is_weekly_row = col(WEEK).isNotNull()
    phone_stats_df = (
        repartition_without_coalescing(grouped_df, PHONE)
        .groupBy(PHONE)
        .agg(
            *[
                F.sum(when(is_weekly_row, col(name))).alias(name)
                for name in (*_COUNT_COLUMNS, "active_days")
            ],
            F.sum(when(is_weekly_row, col("total_revenue")))
            .cast(AMOUNT_SUM_TYPE)
            .alias("total_revenue"),
            F.min("first_event_time").alias("first_event_time"),
            F.max("last_event_time").alias("last_event_time"),
            expr(
                f"min_by({TYPE_ID}, struct(-event_count, {TYPE_ID})) FILTER (WHERE {TYPE_ID} IS NOT NULL)"
            ).alias("main_type_id"),
            count_if(is_weekly_row & is_qualifying_week(threshold)).alias(
                "qualifying_weeks"
            ),
        )
    )
    zero_fill_cols = [
        *_COUNT_COLUMNS,
        "active_days",
        "total_revenue",
        "qualifying_weeks",
    ]
    return (
        dimension_df.select(PHONE, "region")
        .join(phone_stats_df, PHONE, "left")
        .fillna(0, subset=zero_fill_cols)
    )


def aggregate_usage_by_age_band(
    dated_events_df: DataFrame,
    lookup_df: DataFrame,
    dimension_df: DataFrame,
    band_years: int = 10,
) -> DataFrame:
    """Aggregate event count, distinct subscribers and revenue by usage type and age band as of the event date."""
    daily_df = dated_events_df.groupBy(PHONE, "event_date", TYPE_ID).agg(
        count("*").alias("events"), F.sum(REVENUE).alias("revenue")
    )
    age = age_in_years("date_of_birth", "event_date")
    banded_df = daily_df.join(
        dimension_df.select(PHONE, "date_of_birth"), PHONE
    ).withColumn("age_band", age - age % band_years)
    return (
        label_events(banded_df, lookup_df)
        .groupBy("age_band", "usage_type")
        .agg(
            F.sum("events").alias("event_count"),
            count_distinct(PHONE).alias("subscriber_count"),
            F.sum("revenue").cast(AMOUNT_SUM_TYPE).alias("revenue"),
        )
    )
