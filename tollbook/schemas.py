"""Schemas for the input feeds and the core warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import StructType

from tollbook.rules import SOURCE_SYSTEMS, SourceSystem

PHONE = "cell_phone_number"
FACT_PHONE = "cell_phone_number_fk"
WEEK = "week_end_date"
TYPE_ID = "usage_event_type_id"
REVENUE = "usage_event_revenue"

SUBSCRIBER_ATTRIBUTES = (
    "first_name",
    "last_name",
    "date_of_birth",
    "sim_activation_date",
    "region",
)
SUBSCRIBER_FIELDS = (PHONE, *SUBSCRIBER_ATTRIBUTES)
USAGE_FIELDS = ("msisdn", TYPE_ID, REVENUE, "usage_event_date_time")

AMOUNT_TYPE = "DECIMAL(18,4)"
AMOUNT_SUM_TYPE = "DECIMAL(28,4)"
FACT_REVENUE_DIGITS = 8
FACT_REVENUE_TYPE = f"DECIMAL({FACT_REVENUE_DIGITS + 2},2)"
FACT_REVENUE_SUM_TYPE = "DECIMAL(20,2)"


@dataclass(frozen=True)
class Table:
    """A table definition: DDL schema, partition columns and declared string column widths."""

    name: str
    ddl: str
    partition_by: tuple[str, ...] = ()
    widths: Mapping[str, int] = field(default_factory=dict, compare=False)

    @property
    def schema(self) -> StructType:
        """The columns as a Spark schema."""
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return self.schema.fieldNames()


def _subscriber_feed_schema(source: SourceSystem) -> str:
    string_columns = ", ".join(f"{column} STRING" for column in source.columns)
    return f"uniqueid BIGINT, {string_columns}, delivery_date DATE"


LINES_SCHEMA = "file_name STRING, line_no BIGINT, line_text STRING"

FEED_SCHEMAS = {
    **{source.feed: _subscriber_feed_schema(source) for source in SOURCE_SYSTEMS},
    "usage_records": (
        "record_id BIGINT, msisdn STRING, usage_event_date_time STRING, usage_event_type_id STRING, "
        "usage_event_revenue STRING, file_name STRING, received_at TIMESTAMP_NTZ"
    ),
    "usage_types": "usage_event_type_id STRING, usage_type STRING",
    "subscriber_lines": LINES_SCHEMA,
    "usage_lines": LINES_SCHEMA,
    "lookup_lines": LINES_SCHEMA,
    "match_reviews": (
        "review_id BIGINT, left_source STRING, left_uniqueid BIGINT, right_source STRING, "
        "right_uniqueid BIGINT, reviewed_on DATE, same_person BOOLEAN"
    ),
}

STAGING = {
    source.name: Table(f"staging_{source.name.lower()}", FEED_SCHEMAS[source.feed])
    for source in SOURCE_SYSTEMS
}

AUDIT = Table(
    "audit",
    "unique_id BIGINT, cell_phone_number STRING, first_name STRING, last_name STRING, date_of_birth DATE, "
    "sim_activation_date DATE, region STRING, source_system_name STRING, is_master_record BOOLEAN",
    widths={
        PHONE: 10,
        "first_name": 255,
        "last_name": 255,
        "region": 50,
        "source_system_name": 50,
    },
)

DIMENSION = Table(
    "dimension",
    "cell_phone_number STRING, first_name STRING, last_name STRING, date_of_birth DATE, "
    "sim_activation_date DATE, region STRING, source_system_name STRING",
    widths={
        PHONE: 10,
        "first_name": 100,
        "last_name": 100,
        "region": 50,
        "source_system_name": 50,
    },
)

QUALIFYING_WEEK_SCHEMA = (
    f"cell_phone_number_fk STRING, reporting_date DATE, total_revenue {FACT_REVENUE_TYPE}, "
    "total_call_count BIGINT, total_sms_count BIGINT, region STRING"
)

FACT = Table(
    "fact",
    f"fact_id BIGINT, {QUALIFYING_WEEK_SCHEMA}",
    widths={FACT_PHONE: 10, "region": 50},
)

CORE_TABLES = (*STAGING.values(), AUDIT, DIMENSION, FACT)
