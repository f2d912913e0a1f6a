"""Predefined usage event queries over the feeds in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tollbook.functions.dates import week_end, week_start
from tollbook.plans.layers import Layers
from tollbook.schemas import PHONE, REVENUE, TYPE_ID, WEEK

_EVENT_COLUMNS = ("record_id", PHONE, "event_time", WEEK, TYPE_ID, REVENUE)


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct record's day-first timestamp and assign its Monday-to-Sunday week."""
    event_times = (
        Layers(spark, data_dir).events.select("record_id", "event_time").distinct()
    )
    return event_times.withColumns(
        {"week_start_date": week_start("event_time"), WEEK: week_end("event_time")}
    )


def clean_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw usage records into typed events without dropping rows, flagging defaulted revenue."""
    return Layers(spark, data_dir).events.select(*_EVENT_COLUMNS, "revenue_defaulted")


def classify_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each event from the type lookup, and flag it as an SMS, a call, both or neither."""
    return Layers(spark, data_dir).labelled_events.select(
        *_EVENT_COLUMNS, "usage_type", "is_sms", "is_call"
    )


def weekly_usage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, calls and SMS per phone and week, before any threshold filter or subscriber join."""
    return Layers(spark, data_dir).weekly_totals
