"""Pipeline layers from the raw feeds to the fact table, exposed as lazy DataFrames for analysis."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tollbook.rules import DEFAULT_RULES, Rules
from tollbook.schemas import DIMENSION, PHONE
from tollbook.sources.feeds import FeedReader
from tollbook.subscribers.cleaning import clean_records, combine_sources
from tollbook.subscribers.mastering import add_audit_columns, select_masters
from tollbook.usage import qualification, totals
from tollbook.usage.cleaning import (
    clean_events,
    clean_types,
    label_events,
    filter_dated_events,
)


class Layers:
    """Builds each layer's plan on first use. Spark computes only the columns that a query reads."""

    def __init__(
        self, spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
    ):
        self.feeds = FeedReader(spark, data_dir)
        self.rules = rules

    @cached_property
    def raw_subscribers(self) -> DataFrame:
        """All subscriber records as raw strings, with standardized column names."""
        return combine_sources(self.feeds.subscribers())

    @cached_property
    def subscribers(self) -> DataFrame:
        """All cleaned subscriber records."""
        return clean_records(self.raw_subscribers, self.rules.priorities)

    @cached_property
    def audit(self) -> DataFrame:
        """All cleaned records, with surrogate keys and one master flagged per phone."""
        return add_audit_columns(self.subscribers)

    @cached_property
    def dimension(self) -> DataFrame:
        """The master record for each phone."""
        return select_masters(self.subscribers).select(DIMENSION.columns)

    @cached_property
    def raw_usage(self) -> DataFrame:
        """All usage records as raw strings."""
        return self.feeds.read("usage_records")

    @cached_property
    def lookup(self) -> DataFrame:
        """The usage type lookup table, with parsed IDs."""
        return clean_types(self.feeds.read("usage_types"))

    @cached_property
    def events(self) -> DataFrame:
        """All cleaned usage records."""
        return clean_events(self.raw_usage, self.rules.decimal_comma)

    @cached_property
    def dated_events(self) -> DataFrame:
        """Events with a valid timestamp."""
        return filter_dated_events(self.events)

    @cached_property
    def labelled_events(self) -> DataFrame:
        """All events with their usage type label."""
        return label_events(self.events, self.lookup)

    @cached_property
    def dated_labelled_events(self) -> DataFrame:
        """Events with a valid timestamp, labelled with their usage type."""
        return label_events(self.dated_events, self.lookup)

    @cached_property
    def weekly_totals(self) -> DataFrame:
        """Weekly usage totals per phone, including phones missing from the dimension."""
        return totals.weekly_totals(self.dated_labelled_events)

    @cached_property
    def subscriber_weeks(self) -> DataFrame:
        """Weekly totals for known phones, joined to their master records."""
        return self.weekly_totals.join(self.dimension, PHONE)

    @cached_property
    def assessed_weeks(self) -> DataFrame:
        """Totals by phone and week, including undated usage, with the reason each is reported or excluded."""
        totals_with_counts = totals.compute_totals_with_audit_counts(
            self.events, self.lookup
        )
        return qualification.classify_weeks(
            totals_with_counts, self.dimension, self.rules.threshold
        )

    @cached_property
    def qualifying_weeks(self) -> DataFrame:
        """Fact rows without ``fact_id``, avoiding the sort needed to assign it."""
        return qualification.qualifying_weeks(
            self.weekly_totals, self.dimension, self.rules.threshold
        )

    @cached_property
    def fact(self) -> DataFrame:
        """Qualifying weeks with the ``fact_id`` surrogate key."""
        return qualification.with_fact_id(self.qualifying_weeks)
