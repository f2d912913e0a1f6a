"""Load the audit, dimension and fact tables.

Each load has two steps: prepare computes and validates the rows without modifying any table, and store
writes them along with the data quality findings. Key violations therefore never reach a table.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tollbook.operators.integrity import (
    foreign_key_violations,
    primary_key_violations,
    require_none,
    width_violations,
)
from tollbook.quality import metrics
from tollbook.rules import DEFAULT_RULES, Rules
from tollbook.schemas import (
    AUDIT,
    CORE_TABLES,
    DIMENSION,
    FACT,
    FACT_PHONE,
    PHONE,
    STAGING,
    TYPE_ID,
    Table,
)
from tollbook.session import materialize, run_concurrently
from tollbook.sources.suppression import drop_erased_rows
from tollbook.sources.warehouse import Warehouse
from tollbook.subscribers.cleaning import clean_records, combine_sources
from tollbook.subscribers.mastering import add_audit_columns
from tollbook.usage.cleaning import clean_events
from tollbook.usage.qualification import classify_weeks, fact_columns, with_fact_id
from tollbook.usage.totals import WEEKLY_TOTAL_SCHEMA, compute_totals_with_audit_counts


def _findings_table(name: str, ddl: str) -> Table:
    return Table(name, f"{ddl}, stage STRING", partition_by=("stage",))


# These tables are partitioned by stage. Each partition holds the findings from that stage's latest load.
METRICS = _findings_table("load_metrics", "metric STRING, row_count BIGINT")
WIDE_VALUES = _findings_table(
    "wide_values",
    "row_key STRING, column_name STRING, actual_size INT, allowed_size INT",
)
BAD_LOOKUP_IDS = _findings_table(
    "bad_lookup_ids", "key_value STRING, problem STRING, row_count BIGINT"
)
OVERSIZED_WEEKS = _findings_table("oversized_weeks", WEEKLY_TOTAL_SCHEMA)


@dataclass(frozen=True)
class TableLoad:
    """A table's validated rows, their data quality findings, and optionally the unfiltered rows (``chosen_from``)."""

    table: Table
    rows: DataFrame
    findings: Mapping[Table, DataFrame]
    replaces_schema: bool = False
    chosen_from: DataFrame | None = None

    def store(self, warehouse: Warehouse) -> DataFrame:
        """Overwrite the table and this stage's findings, and return the stored rows."""
        write = warehouse.replace if self.replaces_schema else warehouse.reload
        run_concurrently(
            warehouse.spark,
            partial(write, self.table, self.rows),
            *[
                partial(warehouse.reload_partition, *finding, self.table.name)
                for finding in self.findings.items()
            ],
        )
        return warehouse.read(self.table)


def create_tables(warehouse: Warehouse) -> None:
    """Create the staging, audit, dimension and fact tables if they do not exist."""
    for table in CORE_TABLES:
        warehouse.create(table)


def stage_feeds(warehouse: Warehouse, feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Reload each source system's staging table with its raw feed, excluding erased phones, and return their union."""
    filtered_feeds = {
        table: drop_erased_rows(warehouse, feeds[name])
        for name, table in STAGING.items()
    }
    run_concurrently(
        warehouse.spark,
        *[partial(warehouse.reload, *load) for load in filtered_feeds.items()],
    )
    return combine_sources(
        {name: warehouse.read(table) for name, table in STAGING.items()}
    )


def prepare_audit(staged_records: DataFrame, rules: Rules = DEFAULT_RULES) -> TableLoad:
    """Clean the staged records, assign surrogate keys, and flag one master per phone."""
    audit = materialize(
        add_audit_columns(clean_records(staged_records, rules.priorities)).select(
            AUDIT.columns
        )
    )
    return build_audit_load(audit, rules)


def build_audit_load(audit: DataFrame, rules: Rules = DEFAULT_RULES) -> TableLoad:
    """Build the audit load from keyed and flagged records, with per-source counts and column width violations."""
    findings = {
        METRICS: metrics.subscriber_counts(audit, rules.priorities),
        WIDE_VALUES: width_violations(audit, "unique_id", AUDIT.widths),
    }
    return TableLoad(AUDIT, audit, findings)


def select_flagged_masters(audit: DataFrame) -> DataFrame:
    """Return an audit table's master records, projected to the dimension's columns."""
    return audit.filter("is_master_record").select(DIMENSION.columns)


def prepare_dimension(masters: DataFrame) -> TableLoad:
    """Validate that the masters' phones are unique and non-null. Oversized values are reported but not truncated."""
    require_none(primary_key_violations(masters, PHONE), "The dimension's primary key")
    findings = {
        METRICS: metrics.dimension_counts(masters),
        WIDE_VALUES: width_violations(masters, PHONE, DIMENSION.widths),
    }
    return TableLoad(DIMENSION, masters, findings, replaces_schema=True)


def prepare_fact(
    usage: DataFrame,
    lookup: DataFrame,
    dimension: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> TableLoad:
    """Compute the qualifying weeks, and audit counts for all excluded usage, in one pass over the raw records."""
    totals = compute_totals_with_audit_counts(
        clean_events(usage, rules.decimal_comma), lookup
    )
    classified_weeks = materialize(classify_weeks(totals, dimension, rules.threshold))
    fact = with_fact_id(
        classified_weeks.filter(col("outcome") == "reported").select(fact_columns())
    )
    findings = {
        METRICS: metrics.usage_counts(classified_weeks),
        BAD_LOOKUP_IDS: primary_key_violations(lookup, TYPE_ID),
        OVERSIZED_WEEKS: classified_weeks.filter(col("outcome") == "too_large"),
    }
    return TableLoad(FACT, fact, findings, chosen_from=classified_weeks)


def validate_fact_foreign_key(fact: DataFrame, dimension: DataFrame) -> None:
    """Raise :class:`~tollbook.operators.integrity.IntegrityError` if a fact row has no dimension row."""
    require_none(
        foreign_key_violations(fact, FACT_PHONE, dimension, PHONE),
        "The fact's foreign key",
    )
