"""Standardize subscriber records from all source systems into one typed schema."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, lit, try_element_at

from tollbook.functions.dates import parse_date
from tollbook.functions.phones import normalize_phone
from tollbook.operators.columns import union_by_name
from tollbook.rules import DEFAULT_PRIORITIES, SOURCE_SYSTEMS
from tollbook.schemas import PHONE


def combine_sources(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the source tables using the common column names and add ``source_system_name``.

    Values remain raw strings. Columns missing from a source are null.
    """
    return union_by_name(
        tables[source.name]
        .withColumnsRenamed(dict(source.columns))
        .withColumn("source_system_name", lit(source.name))
        for source in SOURCE_SYSTEMS
    )


def source_priority(priorities: Mapping[str, int]) -> Column:
    """Return the priority of a record's source system, or null if none is configured."""
    entries = [lit(part) for entry in priorities.items() for part in entry]
    return try_element_at(create_map(*entries), col("source_system_name"))


def clean_records(
    raw_records: DataFrame, priorities: Mapping[str, int] = DEFAULT_PRIORITIES
) -> DataFrame:
    """Normalize the phone number, parse both dates and add ``source_priority``. Names and regions are unchanged."""
    return raw_records.withColumns(
        {
            PHONE: normalize_phone(PHONE),
            "date_of_birth": parse_date("date_of_birth"),
            "sim_activation_date": parse_date("sim_activation_date"),
            "source_priority": source_priority(priorities),
        }
    )
