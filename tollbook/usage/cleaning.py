"""Parse raw switch records into typed, labelled events. Every step also supports streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, to_date

from tollbook.functions.dates import parse_timestamp, week_end
from tollbook.functions.numbers import parse_amount, parse_whole_number
from tollbook.functions.phones import normalize_phone
from tollbook.functions.text import contains_ignore_case
from tollbook.operators.columns import prevent_pushdown
from tollbook.operators.joins import join_lookup
from tollbook.schemas import PHONE, REVENUE, TYPE_ID, WEEK

# Maps each flag to the keyword to match in the usage type label. A label may match both.
LABEL_KEYWORDS = {"is_sms": "sms", "is_call": "call"}


def clean_events(records: DataFrame, decimal_comma: bool = False) -> DataFrame:
    """Parse raw fields into typed columns without dropping rows; other columns pass through.

    An unparseable timestamp leaves ``event_time`` and ``week_end_date`` null. Unparseable revenue defaults to 0
    with ``revenue_defaulted`` set, because the event still counts as a call or an SMS.
    """
    parsed = records.withColumns(
        {
            PHONE: normalize_phone("msisdn"),
            "event_time": parse_timestamp("usage_event_date_time"),
            TYPE_ID: parse_whole_number(TYPE_ID),
            REVENUE: parse_amount(REVENUE, decimal_comma),
        }
    )
    return parsed.withColumns(
        {
            WEEK: week_end("event_time"),
            REVENUE: expr(f"coalesce({REVENUE}, 0)"),
            "revenue_defaulted": expr(f"{REVENUE} IS NULL"),
        }
    )


def filter_dated_events(events: DataFrame) -> DataFrame:
    """Keep cleaned events with a non-null ``event_time`` and add ``event_date``."""
    dated_events = events.withColumn(
        "event_time", prevent_pushdown(col("event_time"))
    ).filter("event_time IS NOT NULL")
    return dated_events.withColumns(
        {WEEK: week_end("event_time"), "event_date": to_date("event_time")}
    )


def clean_types(usage_types: DataFrame) -> DataFrame:
    """Parse the lookup's type id with the same rule used for events, so the join keys match."""
    return usage_types.withColumn(TYPE_ID, parse_whole_number(TYPE_ID))


def label_events(
    events: DataFrame, lookup: DataFrame, *extra_columns: Column
) -> DataFrame:
    """Add ``usage_type``, ``is_sms``, ``is_call`` and any ``extra_columns`` from the cleaned type lookup.

    An event with an unmatched type keeps its revenue and has both flags false. A duplicate lookup id duplicates
    its events; the fact load reports such ids rather than choosing between their labels.
    """
    flags = [
        contains_ignore_case("usage_type", keyword).alias(flag)
        for flag, keyword in LABEL_KEYWORDS.items()
    ]
    labels = lookup.select(TYPE_ID, "usage_type", *flags, *extra_columns)
    return join_lookup(events, labels, [TYPE_ID], "left").fillna(
        False, subset=list(LABEL_KEYWORDS)
    )
