"""History tables stored alongside the core tables so that views and later merges can reuse a refresh's results.

The refresh counts as merge 0. Each later merge has one partition in every table partitioned by ``merge_no``.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, lit, map_from_arrays

from tollbook.rules import Rules
from tollbook.schemas import DIMENSION, FEED_SCHEMAS, USAGE_FIELDS, WEEK, Table
from tollbook.sources.warehouse import Warehouse
from tollbook.usage.totals import WEEKLY_TOTAL_SCHEMA

RULES_SCHEMA = "threshold STRING, priorities MAP<STRING, INT>, decimal_comma BOOLEAN"


def _merge_partitioned_table(name: str, ddl: str) -> Table:
    return Table(name, f"{ddl}, merge_no INT", partition_by=("merge_no",))


USAGE = Table("usage", FEED_SCHEMAS["usage_records"])
# The same table, with the schema that a refresh writes. Rows written through ``USAGE`` have no ``summed_under``.
SUMMED_USAGE = Table(USAGE.name, f"{USAGE.ddl}, summed_under STRING")
USAGE_TYPES = Table("usage_types", FEED_SCHEMAS["usage_types"])
USAGE_TOTALS = _merge_partitioned_table("usage_totals", WEEKLY_TOTAL_SCHEMA)
MERGED_USAGE = _merge_partitioned_table(
    "merged_usage",
    f"file_name STRING, line_no BIGINT, {' STRING, '.join(USAGE_FIELDS)} STRING",
)
MERGED_RECORDS = _merge_partitioned_table(
    "merged_records", f"unique_id BIGINT, {DIMENSION.ddl}"
)
MERGED_FILES = _merge_partitioned_table(
    "merged_files", "file_name STRING, row_count BIGINT, digest BIGINT"
)
MERGE_STATE = Table("merge_state", f"merge_no INT, is_applied BOOLEAN, {RULES_SCHEMA}")


def rules_to_columns(rules: Rules) -> dict[str, Column]:
    """Serialize the rules to literal columns matching ``RULES_SCHEMA``."""
    return {
        "threshold": lit(str(rules.threshold)),
        "priorities": map_from_arrays(
            lit(list(rules.priorities)), lit(list(rules.priorities.values()))
        ),
        "decimal_comma": lit(rules.decimal_comma),
    }


def rules_from_row(row: Row) -> Rules:
    """Deserialize the rules from a row written with :func:`rules_to_columns`."""
    return Rules(Decimal(row.threshold), row.priorities, row.decimal_comma)


@dataclass(frozen=True)
class MergeState:
    """The latest stored merge, whether it has been applied to the core tables, and the refresh's rules."""

    merge_no: int
    is_applied: bool
    rules: Rules

    @classmethod
    def of(cls, warehouse: Warehouse) -> MergeState:
        """Read the merge state of a warehouse that retains its usage history."""
        if not warehouse.has_rows(MERGE_STATE):
            raise ValueError(
                f"No refresh has kept its usage in {warehouse.folder}, so nothing can be merged into it"
            )
        row = warehouse.read(MERGE_STATE).first()
        return cls(row.merge_no, row.is_applied, rules_from_row(row))

    def store(self, warehouse: Warehouse) -> None:
        """Overwrite the stored state in a single write."""
        columns = {
            "merge_no": lit(self.merge_no),
            "is_applied": lit(self.is_applied),
            **rules_to_columns(self.rules),
        }
        warehouse.reload(
            MERGE_STATE, warehouse.spark.range(1, numPartitions=1).withColumns(columns)
        )


def store_totals(warehouse: Warehouse, totals: DataFrame, merge_no: int) -> None:
    """Store a merge's dated totals for all phones, including unknown ones, to avoid parsing its events again."""
    warehouse.reload_partition(
        USAGE_TOTALS, totals.filter(col(WEEK).isNotNull()), merge_no
    )


def totals_fingerprint_sql(warehouse: Warehouse, rules: Rules) -> str:
    """Return SQL that computes a fingerprint of the stored lookup and the rules that weekly totals depend on."""
    lookup_digest = f"sum(CAST(xxhash64(to_json(struct({', '.join(USAGE_TYPES.columns)}))) AS DECIMAL(38,0)))"
    fingerprint_expr = (
        f"concat_ws(':', '{rules.decimal_comma}', CAST({lookup_digest} AS STRING))"
    )
    return f"SELECT {fingerprint_expr} FROM {warehouse.sql_name(USAGE_TYPES.name)}"


def reset_history(
    warehouse: Warehouse,
    usage: DataFrame,
    lookup: DataFrame,
    totals: DataFrame,
    rules: Rules,
) -> None:
    """Replace the history of all earlier refreshes and merges with this refresh's usage, lookup and weekly totals.

    Usage rows carry the totals' fingerprint in ``summed_under``, so that views can read the totals instead. The totals
    are truncated first and written last, so they never coexist with usage from a different refresh.
    """
    for table in filter(
        warehouse.has_rows, (USAGE_TOTALS, MERGED_USAGE, MERGED_RECORDS, MERGED_FILES)
    ):
        warehouse.reload(table, warehouse.read(table).limit(0))
    warehouse.reload(USAGE_TYPES, lookup)
    fingerprint = warehouse.spark.sql(totals_fingerprint_sql(warehouse, rules)).first()[
        0
    ]
    warehouse.replace(SUMMED_USAGE, usage.withColumn("summed_under", lit(fingerprint)))
    store_totals(warehouse, totals, 0)
    MergeState(0, True, rules).store(warehouse)
