"""Predefined subscriber master data queries over the feeds in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tollbook.plans.layers import Layers
from tollbook.rules import STRICT_PRIORITIES
from tollbook.schemas import SUBSCRIBER_FIELDS
from tollbook.sources.warehouse import Warehouse
from tollbook.subscribers import history, mastering, people, stewardship


def clean_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the three sources into one schema with normalized phone numbers, parsed dates and source priority."""
    records = Layers(spark, data_dir).subscribers
    return records.select(
        "source_system_name",
        "uniqueid",
        *SUBSCRIBER_FIELDS,
        "source_priority",
        "delivery_date"
    )


def select_master_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select master records with source priority A > B > C and flag those that differ from the default."""
    return mastering.select_masters_with_priorities(
        Layers(spark, data_dir).subscribers, STRICT_PRIORITIES
    )


def survivorship_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each phone's records and report the survivorship rule that ranked each duplicate below the master."""
    return mastering.rank_by_survivorship(Layers(spark, data_dir).subscribers)


def golden_record_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each master record's missing fields from the top-ranked duplicate that has them."""
    return mastering.build_golden_records(Layers(spark, data_dir).subscribers)


def dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each phone's master record."""
    warehouse = Warehouse.fresh(spark)
    warehouse.reload(
        history.HISTORY,
        history.build_master_history(Layers(spark, data_dir).subscribers),
    )
    return warehouse.read(history.HISTORY)


def fact_region_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each qualifying week to the region as of that week rather than the current region."""
    layers = Layers(spark, data_dir)
    return history.join_regions_as_of(
        layers.qualifying_weeks, history.build_master_history(layers.subscribers)
    )


def recycled_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reassigned phone numbers and flag those whose master record is still the former owner."""
    return history.detect_owner_changes(Layers(spark, data_dir).subscribers)


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure subscriber overlap between sources and report which source supplies the master record."""
    return stewardship.compute_source_overlap(Layers(spark, data_dir).subscribers)


def attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the phones whose records have conflicting names, dates or regions."""
    return stewardship.find_attribute_conflicts(Layers(spark, data_dir).subscribers)


def region_alias_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely aliases for the same town from regions that frequently co-occur on the same phones."""
    return stewardship.find_region_aliases(Layers(spark, data_dir).subscribers)


def usage_before_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the subscribers who were charged before their recorded SIM activation."""
    layers = Layers(spark, data_dir)
    return stewardship.find_pre_activation_usage(layers.dated_events, layers.dimension)


def similar_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phone pairs whose owners have the same birth date and names within an edit distance of one."""
    return people.find_typo_pairs(Layers(spark, data_dir).dimension)


def approx_similar_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate subscribers within a region by fuzzy name matching, without requiring a birth date."""
    return people.find_similar_name_pairs(Layers(spark, data_dir).dimension)


def person_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster records linked directly or transitively by phone number or by name and birth date."""
    return people.cluster_records(Layers(spark, data_dir).audit)
