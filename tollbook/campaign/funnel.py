"""Funnel metrics (subscriber base, active, qualifying) by threshold, region and activation cohort."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    inline,
    lit,
    product,
    sequence,
    struct,
    when,
)

from tollbook.functions.dates import week_end
from tollbook.functions.numbers import safe_divide
from tollbook.operators.joins import join_null_safe
from tollbook.rules import DEFAULT_THRESHOLD
from tollbook.schemas import AMOUNT_SUM_TYPE, FACT_PHONE, PHONE, WEEK
from tollbook.usage.qualification import is_qualifying_week, meets_threshold

CANDIDATE_THRESHOLDS = (10, 20, 30, 50, 100, 500)


def compare_thresholds(
    subscriber_weeks: DataFrame, thresholds: Sequence[int] = CANDIDATE_THRESHOLDS
) -> DataFrame:
    """Compute weekly qualifier counts and revenue for every threshold in a single aggregation."""
    threshold_metrics = [
        struct(
            lit(threshold).alias("threshold"),
            count("*").alias("active_subscribers"),
            count_if(meets_threshold(Decimal(threshold))).alias("qualifiers"),
            F.sum(
                when(
                    meets_threshold(Decimal(threshold)), col("total_revenue")
                ).otherwise(0)
            )
            .cast(AMOUNT_SUM_TYPE)
            .alias("qualifying_revenue"),
        )
        for threshold in thresholds
    ]
    weekly_metrics = subscriber_weeks.groupBy(WEEK).agg(
        array(*threshold_metrics).alias("outcomes")
    )
    exploded = weekly_metrics.select(WEEK, inline("outcomes"))
    return exploded.withColumn(
        "qualifier_share", safe_divide("qualifiers", "active_subscribers")
    )


def compute_rates_by_region(
    weekly_totals: DataFrame,
    dimension: DataFrame,
    threshold: Decimal = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute the base-to-active and active-to-qualifying rates per week, region and source system."""
    group_cols = ["region", "source_system_name"]
    base_counts = dimension.groupBy(group_cols).agg(
        count("*").alias("base_subscribers")
    )
    active_counts = (
        weekly_totals.join(dimension, PHONE)
        .groupBy(WEEK, *group_cols)
        .agg(
            count("*").alias("active_subscribers"),
            count_if(is_qualifying_week(threshold)).alias("qualifiers"),
        )
    )
    return join_null_safe(active_counts, base_counts, group_cols).select(
        WEEK,
        *group_cols,
        "base_subscribers",
        "active_subscribers",
        "qualifiers",
        safe_divide("active_subscribers", "base_subscribers").alias("active_rate"),
        safe_divide("qualifiers", "active_subscribers").alias("qualifying_rate"),
    )


def build_activation_cohorts(
    weekly_totals: DataFrame,
    dimension: DataFrame,
    threshold: Decimal = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Aggregate activity and qualification by SIM activation week and weeks since activation."""
    cohort_members = dimension.select(
        PHONE, week_end("sim_activation_date").alias("cohort_week")
    ).dropna()
    cohort_sizes = cohort_members.groupBy("cohort_week").agg(
        count("*").alias("cohort_size")
    )
    activity = (
        weekly_totals.join(cohort_members, PHONE)
        .filter(col(WEEK) >= col("cohort_week"))
        .groupBy(
            "cohort_week",
            expr(f"int(datediff({WEEK}, cohort_week) DIV 7) AS weeks_since"),
        )
        .agg(
            count("*").alias("active_subscribers"),
            count_if(meets_threshold(threshold)).alias("qualifiers"),
            F.sum("total_revenue").cast(AMOUNT_SUM_TYPE).alias("revenue"),
        )
    )
    return activity.join(cohort_sizes, "cohort_week").select(
        "cohort_week",
        "weeks_since",
        "cohort_size",
        "active_subscribers",
        "qualifiers",
        "revenue",
        safe_divide("active_subscribers", "cohort_size").alias("active_share"),
    )


def compute_first_reward_curve(
    fact: DataFrame, dimension: DataFrame, first_sunday: date, last_sunday: date
) -> DataFrame:
    """Estimate the cumulative share of new SIMs rewarded, by source system and weeks since activation.

    Uses the Kaplan-Meier estimator to handle right-censoring: a SIM counts only for the weeks in which it
    was observed. A simple ratio would treat SIMs activated late in the period as never qualifying.
    """
    sims = dimension.select(
        PHONE,
        "source_system_name",
        week_end("sim_activation_date").alias("cohort_week"),
    )
    new_sims = sims.filter(col("cohort_week").between(first_sunday, last_sunday))
    in_observation_window = col("reporting_date").between(
        col("cohort_week"), last_sunday
    )
    first_reward_dates = (
        new_sims.join(
            fact, (col(FACT_PHONE) == col(PHONE)) & in_observation_window, "left"
        )
        .groupBy(sims.columns)
        .agg(F.min("reporting_date").alias("rewarded_on"))
    )
    duration_weeks = (
        datediff(coalesce("rewarded_on", lit(last_sunday)), "cohort_week") / 7
    )
    duration_counts = first_reward_dates.groupBy(
        "source_system_name", duration_weeks.cast("int").alias("weeks_since")
    ).agg(count("*").alias("ended_waits"), count("rewarded_on").alias("first_rewards"))
    # A SIM is in the risk set for every week up to and including the week it is rewarded or censored.
    risk_table = (
        duration_counts.withColumn("week_no", explode(sequence(lit(0), "weeks_since")))
        .groupBy("source_system_name", col("week_no").alias("weeks_since"))
        .agg(
            F.sum("ended_waits").alias("waiting_sims"),
            expr("sum(if(week_no = weeks_since, first_rewards, 0)) AS first_rewards"),
        )
    )
    cumulative_window = Window.partitionBy("source_system_name").orderBy("weeks_since")
    return risk_table.withColumn(
        "rewarded_share",
        1
        - product(1 - safe_divide("first_rewards", "waiting_sims")).over(
            cumulative_window
        ),
    )
