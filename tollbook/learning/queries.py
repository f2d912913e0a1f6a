"""Model entry points over the feeds in ``data_dir``. Predictions are evaluated on the campaign's final weeks."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tollbook.learning import (
    abuse,
    forecast,
    imputation,
    matching,
    outliers,
    propensity,
    segments,
    uplift,
)
from tollbook.learning.classifier import evaluate_probabilities, record_model_metrics
from tollbook.plans.layers import Layers
from tollbook.rules import CAMPAIGN_SUNDAYS
from tollbook.schemas import PHONE, WEEK
from tollbook.sources.warehouse import Warehouse
from tollbook.subscribers.stewardship import (
    find_region_aliases,
    resolve_canonical_towns,
    canonicalize_regions,
)
from tollbook.usage.totals import get_observed_week_range

CHURN_WEEKS = 3
TEST_SPLIT_DATE = date(2025, 2, 1)


def predict_qualification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which subscribers will reach the threshold next week, and record evaluation metrics."""
    layers = Layers(spark, data_dir)
    events = layers.dated_labelled_events
    scored = propensity.qualification_probabilities(
        events, layers.dimension, CAMPAIGN_SUNDAYS[-1]
    )
    metrics = evaluate_probabilities(scored, "probability", "qualified")
    record_model_metrics(Warehouse.fresh(spark), "qualification", metrics)
    return scored


def predict_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score active subscribers by their risk of three inactive weeks, and record evaluation metrics."""
    layers = Layers(spark, data_dir)
    as_of = CAMPAIGN_SUNDAYS[-1] - timedelta(weeks=CHURN_WEEKS)
    scored = propensity.churn_risks(
        layers.dated_events, layers.dimension, as_of, CHURN_WEEKS
    )
    record_model_metrics(
        Warehouse.fresh(spark),
        "churn",
        evaluate_probabilities(scored, "churn_risk", "churned"),
    )
    return scored


def learned_record_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a record linkage model on manual reviews, and score both labelled and pending pairs."""
    warehouse = Warehouse.fresh(spark)
    layers = Layers(spark, data_dir)
    comparisons = matching.compare_reviewed_records(
        layers.feeds.read("match_reviews"), layers.subscribers
    )
    warehouse.reload(matching.UNMATCHED_REVIEWS, comparisons.filter("NOT both_exist"))
    scored = matching.score_reviews(comparisons, TEST_SPLIT_DATE)
    metrics = evaluate_probabilities(
        scored.filter("split = 'test'"), "match_probability", "same_person"
    )
    record_model_metrics(warehouse, "record_matching", metrics)
    return scored


def usage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster subscribers into four marketing segments, and store each segment's size and feature means."""
    segmented = segments.segment_subscribers(Layers(spark, data_dir).subscriber_weeks)
    Warehouse.fresh(spark).reload(
        segments.SEGMENTS, segments.describe_segments(segmented)
    )
    return segmented


def forecast_region_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next week's qualifying revenue per region, and record its error against a four-week mean baseline."""
    layers = Layers(spark, data_dir)
    target_sunday = CAMPAIGN_SUNDAYS[-1]
    first_sunday, _ = get_observed_week_range(
        layers.dated_events.filter(col(WEEK) < target_sunday)
    )
    forecasts = forecast.forecast_revenue_by_region(
        layers.qualifying_weeks, target_sunday, first_sunday
    )
    record_model_metrics(
        Warehouse.fresh(spark), "region_revenue", forecast.evaluate_forecasts(forecasts)
    )
    return forecasts


def estimate_lost_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute revenue for events with unparseable amounts, instead of counting them as zero."""
    return imputation.estimate_defaulted_revenue(Layers(spark, data_dir).raw_usage)


def revenue_outlier_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each usage type's normal range of charges, to detect rating errors."""
    return outliers.compute_normal_ranges(Layers(spark, data_dir).events)


def campaign_abuse_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score qualifying weeks for signs of automated traffic and of gaming the threshold."""
    layers = Layers(spark, data_dir)
    return abuse.compute_abuse_scores(layers.dated_labelled_events, layers.dimension)


def campaign_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the revenue uplift from the campaign's reward, overall and by region, merging region aliases."""
    layers = Layers(spark, data_dir)
    subscribers = canonicalize_regions(
        layers.dimension,
        resolve_canonical_towns(find_region_aliases(layers.subscribers)),
    )
    return uplift.estimate_reward_uplift(
        layers.weekly_totals.join(subscribers, PHONE),
        *get_observed_week_range(layers.dated_events)
    )
