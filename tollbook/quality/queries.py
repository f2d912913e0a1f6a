"""Predefined data quality queries over the feeds in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tollbook.operators.columns import union_by_name
from tollbook.plans.layers import Layers
from tollbook.plans.loads import METRICS
from tollbook.quality import (
    checks,
    lineage,
    losses,
    metrics,
    profiles,
    reconciliation,
    repeats,
)
from tollbook.rules import SOURCE_SYSTEMS
from tollbook.schemas import AUDIT, DIMENSION, FACT, PHONE
from tollbook.sources.feeds import FeedReader
from tollbook.sources.warehouse import Warehouse


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate keys in the lookup, the usage feed and the subscriber layers."""
    return checks.find_key_violations(Layers(spark, data_dir))


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phone numbers and type ids referenced by usage and fact rows but missing from the dimension or lookup."""
    return checks.find_orphan_keys(Layers(spark, data_dir))


def check_column_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that exceed the declared column sizes of the audit, dimension and fact tables."""
    return checks.find_oversized_values(Layers(spark, data_dir))


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the input, output and dropped row counts for each stage of a refresh."""
    warehouse = Warehouse.fresh(spark)
    layers = Layers(spark, data_dir)
    stage_metrics = {
        AUDIT: metrics.subscriber_counts(layers.subscribers),
        DIMENSION: metrics.dimension_counts(layers.dimension),
        FACT: metrics.usage_counts(layers.assessed_weeks),
    }
    warehouse.reload(
        METRICS,
        union_by_name(
            df.withColumn("stage", lit(table.name))
            for table, df in stage_metrics.items()
        ),
    )
    return warehouse.read(METRICS).drop("stage")


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all revenue by week, showing how much is reported and why the rest is excluded."""
    return reconciliation.revenue_by_outcome(Layers(spark, data_dir).assessed_weeks)


def phone_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every raw phone number in the subscriber and usage feeds to its normalized form."""
    feeds = FeedReader(spark, data_dir)
    phones = {
        source.feed: feeds.read(source.feed)
        .withColumnsRenamed(dict(source.columns))
        .select(PHONE)
        for source in SOURCE_SYSTEMS
    }
    return profiles.profile_phone_formats(
        {**phones, "usage_records": feeds.read("usage_records").select("msisdn")}
    )


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw string column of the subscriber sources for missing values, length and placeholders."""
    return profiles.profile_columns(Layers(spark, data_dir).raw_subscribers)


def usage_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed, duplicate and late-arriving rows in each usage file."""
    return profiles.profile_usage_files(Layers(spark, data_dir).events)


def resent_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redelivered events and files, and the resulting double-counted revenue."""
    return repeats.find_resent_files(Layers(spark, data_dir).raw_usage)


def fact_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find qualifying weeks inflated by duplicate usage, and flag whether they still qualify after deduplication."""
    layers = Layers(spark, data_dir)
    return repeats.find_double_counted_weeks(
        layers.raw_usage, layers.lookup, layers.dimension
    )


def trace_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every fact row back to all raw subscriber records for its phone number."""
    layers = Layers(spark, data_dir)
    return lineage.trace_source_records(layers.fact, layers.raw_subscribers)


def trace_usage_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every fact row back to the usage files that contribute to its revenue."""
    layers = Layers(spark, data_dir)
    return lineage.trace_source_files(layers.dated_labelled_events, layers.dimension)


def unknown_phone_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a matching subscriber for each malformed phone number, with the revenue not credited to them."""
    layers = Layers(spark, data_dir)
    return losses.find_repairable_phones(layers.events, layers.dimension)


def clock_fault_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign events affected by switch clock skew to their estimated week, and show the effect on rewards."""
    layers = Layers(spark, data_dir)
    return losses.find_clock_skewed_weeks(
        layers.dated_labelled_events, layers.dimension
    )


def week_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missed and incorrect rewards for each grace period, to help choose the weekly cutoff."""
    layers = Layers(spark, data_dir)
    return losses.completeness_by_grace_period(
        layers.dated_labelled_events, layers.dimension
    )
