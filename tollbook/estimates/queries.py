"""Predefined approximate queries over the feeds in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tollbook.estimates import distributions, reach, screening
from tollbook.plans.layers import Layers
from tollbook.sources.warehouse import Warehouse


def approx_active_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active subscribers by week, by region, by both and overall."""
    layers = Layers(spark, data_dir)
    return reach.active_subscribers(layers.dated_events, layers.dimension)


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, seven-day and 28-day distinct active phones from stored daily HyperLogLog sketches."""
    warehouse = Warehouse.fresh(spark)
    warehouse.reload(
        reach.DAILY_SKETCHES,
        reach.build_daily_sketches(Layers(spark, data_dir).dated_events),
    )
    return reach.estimate_rolling_reach(warehouse.read(reach.DAILY_SKETCHES))


def approx_revenue_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of subscribers' weekly revenue, to help set the campaign's threshold."""
    return distributions.estimate_revenue_percentiles(
        Layers(spark, data_dir).subscriber_weeks
    )


def approx_heavy_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter phones by share of weekly events, such as gateways and blank numbers."""
    return distributions.find_heavy_hitters(Layers(spark, data_dir).dated_events)


def approx_unknown_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen usage for phones with no subscriber record, using a stored Bloom filter of known phones."""
    warehouse = Warehouse.fresh(spark)
    layers = Layers(spark, data_dir)
    warehouse.reload(
        screening.PHONE_BLOOM_FILTER,
        screening.build_phone_bloom_filter(layers.dimension),
    )
    return screening.find_unknown_phones(
        layers.events, warehouse.read(screening.PHONE_BLOOM_FILTER)
    )
