"""Qualifying revenue by week and region. Regions are grouped by exact string value, with null as its own group."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    datediff,
    desc,
    expr,
    grouping,
    lag,
    lit,
    row_number,
    when,
)

from tollbook.functions.dates import compact_date
from tollbook.functions.numbers import safe_divide
from tollbook.functions.text import normalize_text
from tollbook.operators.columns import union_by_name
from tollbook.operators.joins import join_null_safe
from tollbook.operators.levels import summary_level
from tollbook.operators.ranking import rank_in_groups
from tollbook.schemas import FACT_PHONE, FACT_REVENUE_SUM_TYPE, PHONE
from tollbook.session import materialize


def _fact_aggregations() -> list[Column]:
    counts = [
        F.sum(name).alias(name) for name in ("total_call_count", "total_sms_count")
    ]
    return [
        F.sum("total_revenue").cast(FACT_REVENUE_SUM_TYPE).alias("total_revenue"),
        *counts,
    ]


def aggregate_by_region_and_week(fact: DataFrame) -> DataFrame:
    """Aggregate subscriber counts and totals by week and region, with the week-over-week revenue change."""
    region_window = Window.partitionBy("region").orderBy("reporting_date")
    is_consecutive_week = (
        datediff("reporting_date", lag("reporting_date").over(region_window)) == 7
    )
    revenue_change = when(
        is_consecutive_week,
        col("total_revenue") - lag("total_revenue").over(region_window),
    )
    region_totals = fact.groupBy("reporting_date", "region").agg(
        count("*").alias("subscriber_count"), *_fact_aggregations()
    )
    return region_totals.withColumn(
        "revenue_change", revenue_change.cast(FACT_REVENUE_SUM_TYPE)
    )


def aggregate_by_town_and_week(fact: DataFrame, town_lookup: DataFrame) -> DataFrame:
    """Aggregate subscriber counts and revenue by week and town, merging spelling variants and aliases."""
    region_totals = fact.groupBy("reporting_date", "region").agg(
        count("*").alias("subscriber_count"), *_fact_aggregations()
    )
    with_towns = region_totals.withColumn(
        "folded_region", normalize_text("region")
    ).join(town_lookup, "folded_region", "left")
    return with_towns.groupBy(
        "reporting_date", coalesce("town", "folded_region").alias("town")
    ).agg(
        count("region").alias("region_spellings"),
        F.sum("subscriber_count").alias("subscriber_count"),
        F.sum("total_revenue").cast(FACT_REVENUE_SUM_TYPE).alias("total_revenue"),
    )


def pivot_by_week(fact: DataFrame, sundays: Sequence[date]) -> DataFrame:
    """Pivot revenue to one row per region and one column per given week, plus ``other_weeks`` and ``all_weeks``."""
    week_cols = [*(f"w{sunday:%Y%m%d}" for sunday in sundays), "other_weeks"]
    week_label = when(
        col("reporting_date").isin(*sundays),
        concat(lit("w"), compact_date("reporting_date")),
    )
    pivoted = (
        fact.withColumn("cell", week_label.otherwise("other_weeks"))
        .groupBy("region")
        .pivot("cell", week_cols)
    )
    all_weeks = expr(" + ".join(f"coalesce({name}, 0)" for name in week_cols))
    return pivoted.agg(F.sum("total_revenue")).withColumn(
        "all_weeks", all_weeks.cast(FACT_REVENUE_SUM_TYPE)
    )


def build_revenue_cube(fact: DataFrame) -> DataFrame:
    """Aggregate qualifying weeks, distinct subscribers and totals by week, by region, by both and overall.

    Each phone has one region and one row per week, so counting first weeks gives an exact distinct count.
    All levels can therefore be rolled up from the finest grain. An empty fact table still produces a
    grand total row of zeros.
    """
    is_first_week = (
        row_number().over(Window.partitionBy(FACT_PHONE).orderBy("reporting_date")) == 1
    )
    region_totals = (
        fact.withColumn("is_first", is_first_week)
        .groupBy("reporting_date", "region")
        .agg(
            count("*").alias("weeks"),
            count_if("is_first").alias("first_weeks"),
            *_fact_aggregations(),
        )
    )
    is_week_rolled_up = grouping("reporting_date") == 1
    cube = region_totals.cube("reporting_date", "region").agg(
        summary_level(),
        F.sum("weeks").alias("qualifying_weeks"),
        when(is_week_rolled_up, F.sum("first_weeks"))
        .otherwise(F.sum("weeks"))
        .alias("subscriber_count"),
        *_fact_aggregations(),
    )
    group_cols = ["summary_level", "reporting_date", "region"]
    default_total_row = fact.sparkSession.sql("SELECT 'total' AS summary_level")
    measures = [
        F.max(name).alias(name) for name in cube.columns if name not in group_cols
    ]
    return (
        union_by_name([cube, default_total_row])
        .groupBy(group_cols)
        .agg(*measures)
        .fillna(0)
    )


def rank_top_subscribers(
    fact: DataFrame, dimension: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` subscribers by revenue per week and region, with their share of the group total.

    Spark applies the per-group limit in each task before the shuffle, so large regions stay cheap.
    """
    group_cols = ["reporting_date", "region"]
    weekly_revenue = materialize(
        fact.select(*group_cols, col(FACT_PHONE).alias(PHONE), "total_revenue")
    )
    rank = row_number().over(
        Window.partitionBy(*group_cols).orderBy(desc("total_revenue"), PHONE)
    )
    top_subscribers = weekly_revenue.withColumn("revenue_rank", rank).filter(
        col("revenue_rank") <= top_n
    )
    group_totals = weekly_revenue.groupBy(group_cols).agg(
        F.sum("total_revenue").alias("group_revenue")
    )
    enriched = join_null_safe(top_subscribers, group_totals, group_cols).join(
        dimension.drop("region"), PHONE
    )
    revenue_share = safe_divide("total_revenue", "group_revenue").alias("revenue_share")
    return enriched.select(
        *group_cols,
        "revenue_rank",
        PHONE,
        "first_name",
        "last_name",
        "total_revenue",
        revenue_share,
    )


def compute_revenue_deciles(fact: DataFrame) -> DataFrame:
    """Aggregate each week's qualifiers into exact deciles, ordered by revenue descending."""
    weekly_revenue = fact.select("reporting_date", FACT_PHONE, "total_revenue")
    ranked = rank_in_groups(
        weekly_revenue, ["reporting_date"], [desc("total_revenue"), FACT_PHONE]
    )
    deciles = ranked.groupBy(
        "reporting_date", expr("int(1 + 10 * (position - 1) DIV group_size) AS decile")
    ).agg(
        count("*").alias("subscriber_count"),
        F.min("total_revenue").alias("min_revenue"),
        F.max("total_revenue").alias("max_revenue"),
        F.sum("total_revenue").alias("decile_revenue"),
    )
    cumulative_share = safe_divide(
        "sum(decile_revenue) OVER (PARTITION BY reporting_date ORDER BY decile)",
        "sum(decile_revenue) OVER (PARTITION BY reporting_date)",
    )
    return deciles.withColumn("cumulative_share", cumulative_share)
