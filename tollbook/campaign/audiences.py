"""Subscriber audiences for marketing. Window functions here process at most one row per phone per day."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    lit,
    unix_date,
    when,
    xxhash64,
)

from tollbook.functions.dates import week_end
from tollbook.operators.partitioning import repartition_without_coalescing
from tollbook.operators.ranking import rank_in_groups
from tollbook.operators.similarity import fingerprint
from tollbook.rules import DEFAULT_THRESHOLD
from tollbook.schemas import AMOUNT_SUM_TYPE, FACT_PHONE, PHONE, REVENUE, WEEK
from tollbook.subscribers.people import identity
from tollbook.usage.qualification import (
    is_qualifying_week,
    meets_threshold,
    stored_revenue,
)
from tollbook.usage.totals import weekly_totals

_CONTACT_DETAILS = ("first_name", "last_name", "region")


def find_near_misses(
    subscriber_weeks_df: DataFrame,
    threshold: Decimal = DEFAULT_THRESHOLD,
    margin: Decimal = Decimal(5),
) -> DataFrame:
    """Return weeks that missed the threshold by at most ``margin``, with each phone's prior qualification history."""
    prior_weeks_window = (
        Window.partitionBy(PHONE)
        .orderBy(WEEK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    qualifying_week = when(is_qualifying_week(threshold), col(WEEK))
    candidates_df = subscriber_weeks_df.filter(
        meets_threshold(threshold - margin)
    ).select(
        PHONE,
        WEEK,
        *_CONTACT_DETAILS,
        "total_revenue",
        (lit(threshold) - col("total_revenue"))
        .cast(AMOUNT_SUM_TYPE)
        .alias("shortfall"),
        count(qualifying_week)
        .over(prior_weeks_window)
        .alias("earlier_qualifying_weeks"),
        F.max(qualifying_week).over(prior_weeks_window).alias("last_qualified"),
    )
    return candidates_df.filter(~meets_threshold(threshold))


def find_dormant_qualifiers(
    dated_labelled_events_df: DataFrame,
    dimension_df: DataFrame,
    as_of: date,
    min_inactive_days: int = 28,
    threshold: Decimal = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return former qualifiers whose last event was at least ``min_inactive_days`` days before ``as_of``."""
    events_to_date_df = dated_labelled_events_df.filter(col("event_date") <= as_of)
    weekly_df = weekly_totals(
        events_to_date_df, F.max("event_date").alias("last_event_date")
    )
    has_qualified = is_qualifying_week(threshold) & (col(WEEK) <= as_of)
    phone_stats_df = weekly_df.groupBy(PHONE).agg(
        F.max("last_event_date").alias("last_event_date"),
        datediff(lit(as_of), F.max("last_event_date")).alias("silent_days"),
        count_if(has_qualified).alias("qualifying_weeks"),
        F.sum(when(has_qualified, stored_revenue())).alias("qualifying_revenue"),
    )
    dormant_df = phone_stats_df.filter(
        (col("qualifying_weeks") > 0) & (col("silent_days") >= min_inactive_days)
    )
    return dimension_df.select(PHONE, *_CONTACT_DETAILS).join(dormant_df, PHONE)


def find_rolling_qualifiers(
    dated_labelled_events_df: DataFrame,
    dimension_df: DataFrame,
    threshold: Decimal = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return the active days on which a subscriber's rolling seven-day revenue meets the threshold."""
    daily_df = dated_labelled_events_df.groupBy(PHONE, "event_date").agg(
        count("*").alias("events"), F.sum(REVENUE).alias("revenue")
    )
    seven_day_window = (
        Window.partitionBy(PHONE).orderBy(unix_date("event_date")).rangeBetween(-6, 0)
    )
    calendar_week_window = Window.partitionBy(PHONE, week_end("window_end"))
    rolling_df = repartition_without_coalescing(daily_df, PHONE).select(
        PHONE,
        col("event_date").alias("window_end"),
        F.sum("events").over(seven_day_window).alias("window_events"),
        F.sum("revenue")
        .over(seven_day_window)
        .cast(AMOUNT_SUM_TYPE)
        .alias("window_revenue"),
        "revenue",
    )
    # Join last: the window functions already sort the rows by phone, so they need no extra sort for the join.
    return (
        rolling_df.withColumn(
            "calendar_week_qualifies",
            F.sum("revenue").over(calendar_week_window) >= threshold,
        )
        .filter(meets_threshold(threshold, "window_revenue"))
        .drop("revenue")
        .join(dimension_df.select(PHONE), PHONE)
    )


def find_pooled_qualifiers(
    totals_df: DataFrame,
    dimension_df: DataFrame,
    threshold: Decimal = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return weeks in which the combined revenue of two or more of a person's phones meets the threshold.

    People are matched on birth date and full name, and identified by their lowest phone number.
    ``missed`` flags the weeks in which no single phone would have qualified.
    """
    owners_df = (
        dimension_df.filter(col(PHONE) != "")
        .select(PHONE, fingerprint(identity()).alias("person"))
        .dropna()
    )
    people_df = owners_df.groupBy("person").agg(F.min(PHONE).alias("person_phone"))
    pooled_df = (
        totals_df.join(owners_df, PHONE)
        .groupBy("person", WEEK)
        .agg(
            count("*").alias("active_phones"),
            F.sum("total_revenue").cast(AMOUNT_SUM_TYPE).alias("pooled_revenue"),
            F.max("total_revenue").alias("best_phone_revenue"),
        )
        .filter(
            (col("active_phones") > 1) & meets_threshold(threshold, "pooled_revenue")
        )
    )
    return (
        people_df.join(pooled_df, "person")
        .drop("person")
        .withColumn("missed", ~meets_threshold(threshold, "best_phone_revenue"))
    )


def assign_control_group(
    fact_df: DataFrame, sample_one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Flag a stratified control group: exactly one in ``sample_one_in`` qualifiers per week and region, rounded up.

    Rows are ranked by a hash of seed, phone and week, so the sample is unbiased, changes weekly and is reproducible.
    """
    stratum_cols = ["reporting_date", "region"]
    qualifiers_df = fact_df.select(
        col(FACT_PHONE).alias(PHONE), *stratum_cols, "total_revenue"
    )
    ranked_df = rank_in_groups(
        qualifiers_df,
        stratum_cols,
        [xxhash64(lit(seed), PHONE, "reporting_date"), PHONE],
    )
    return ranked_df.select(
        *qualifiers_df.columns,
        col("group_size").alias("stratum_size"),
        ((col("position") - 1) * sample_one_in < col("group_size")).alias("is_control"),
    )
