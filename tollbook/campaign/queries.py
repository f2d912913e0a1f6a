"""Predefined campaign queries over the feeds in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tollbook.campaign import audiences, behaviour, funnel, loyalty, revenue
from tollbook.plans.layers import Layers
from tollbook.rules import CAMPAIGN_SUNDAYS
from tollbook.session import materialize, create_output_folder
from tollbook.sources.export import export_delimited
from tollbook.subscribers.stewardship import (
    find_region_aliases,
    resolve_canonical_towns,
)
from tollbook.usage.totals import get_observed_week_range


def revenue_by_region_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate qualifying revenue by week and region, with the week-over-week change."""
    return revenue.aggregate_by_region_and_week(
        Layers(spark, data_dir).qualifying_weeks
    )


def revenue_by_town(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate qualifying revenue by week and town, mapping region aliases to a canonical town name."""
    layers = Layers(spark, data_dir)
    return revenue.aggregate_by_town_and_week(
        layers.qualifying_weeks,
        resolve_canonical_towns(find_region_aliases(layers.subscribers)),
    )


def revenue_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot qualifying revenue to one row per region and one column per campaign week."""
    return revenue.pivot_by_week(
        Layers(spark, data_dir).qualifying_weeks, CAMPAIGN_SUNDAYS
    )


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the campaign by week, region, both and overall, and export that under upper-case headers."""
    summary = materialize(
        revenue.build_revenue_cube(Layers(spark, data_dir).qualifying_weeks)
    )
    export_delimited(
        summary,
        create_output_folder(spark, "exports"),
        "executive_summary",
        upper_case_headers=True,
    )
    return summary


def top_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten qualifiers by revenue for each region and week."""
    layers = Layers(spark, data_dir)
    return revenue.rank_top_subscribers(layers.qualifying_weeks, layers.dimension)


def revenue_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of weekly qualifying revenue using exact subscriber deciles."""
    return revenue.compute_revenue_deciles(Layers(spark, data_dir).qualifying_weeks)


def qualification_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each subscriber's streaks of consecutive qualifying weeks."""
    return loyalty.find_qualifying_streaks(Layers(spark, data_dir).qualifying_weeks)


def qualification_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and lapsed qualifiers per week."""
    return loyalty.count_weekly_transitions(Layers(spark, data_dir).qualifying_weeks)


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekly qualifier counts and revenue across candidate thresholds."""
    return funnel.compare_thresholds(Layers(spark, data_dir).subscriber_weeks)


def qualification_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly funnel rates (base to active to qualifying) by region and source system."""
    layers = Layers(spark, data_dir)
    return funnel.compute_rates_by_region(layers.weekly_totals, layers.dimension)


def activation_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track weekly activity and qualification by SIM activation week."""
    layers = Layers(spark, data_dir)
    return funnel.build_activation_cohorts(layers.weekly_totals, layers.dimension)


def time_to_first_reward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weeks to first reward for SIMs activated during the observed usage period."""
    layers = Layers(spark, data_dir)
    week_range = get_observed_week_range(layers.dated_events)
    return funnel.compute_first_reward_curve(
        layers.qualifying_weeks, layers.dimension, *week_range
    )


def near_miss_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List subscribers just below the weekly threshold, to target with a reminder."""
    return audiences.find_near_misses(Layers(spark, data_dir).subscriber_weeks)


def dormant_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List former qualifiers who were inactive in the campaign's last four weeks, for a win-back offer."""
    layers = Layers(spark, data_dir)
    return audiences.find_dormant_qualifiers(
        layers.dated_labelled_events, layers.dimension, CAMPAIGN_SUNDAYS[-1]
    )


def rolling_seven_day_qualifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscribers who reach the threshold in any rolling seven-day window, even across calendar weeks."""
    layers = Layers(spark, data_dir)
    return audiences.find_rolling_qualifiers(
        layers.dated_labelled_events, layers.dimension
    )


def pooled_person_qualifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people whose combined revenue across multiple phones reaches the weekly threshold."""
    layers = Layers(spark, data_dir)
    return audiences.find_pooled_qualifiers(layers.weekly_totals, layers.dimension)


def campaign_control_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a reproducible 10% random sample of each region's weekly qualifiers to a control group."""
    return audiences.assign_control_group(Layers(spark, data_dir).qualifying_weeks)


def subscriber_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row of usage and campaign metrics per subscriber, including inactive subscribers."""
    layers = Layers(spark, data_dir)
    return behaviour.build_subscriber_profiles(
        layers.dated_labelled_events, layers.dimension
    )


def usage_mix_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage and revenue by subscriber age band and usage type."""
    layers = Layers(spark, data_dir)
    return behaviour.aggregate_usage_by_age_band(
        layers.dated_events, layers.lookup, layers.dimension
    )
