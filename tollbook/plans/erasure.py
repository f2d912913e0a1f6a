"""Apply subscriber erasure requests to all data stored by a refresh and the files merged into it.

Phone numbers are added to the suppression list first, so no load can reintroduce them even if the erasure fails and
must be retried. Exports, dumps and source files are outside the warehouse and are not modified.
"""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tollbook.functions.numbers import parse_amount
from tollbook.operators.columns import union_by_name
from tollbook.plans import history, loads
from tollbook.rules import DEFAULT_RULES, Rules
from tollbook.schemas import (
    AMOUNT_SUM_TYPE,
    CORE_TABLES,
    DIMENSION,
    FACT,
    REVENUE,
    Table,
)
from tollbook.session import materialize, run_concurrently
from tollbook.sources.delimited import QUARANTINED_FILES, QUARANTINED_LINES
from tollbook.sources.staging import list_file_staging_tables
from tollbook.sources.suppression import (
    ERASED_PHONES,
    flag_erased,
    flag_erased_lines,
    resolve_phone_column,
    suppress_phones,
)
from tollbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# The layers from raw data to the fact table. Other tables with phone numbers hold data quality results, totals and
# merged files.
LAYER_TABLES = (*CORE_TABLES, history.USAGE)
_AUXILIARY_TABLES = (
    history.USAGE_TOTALS,
    history.MERGED_USAGE,
    history.MERGED_RECORDS,
    loads.OVERSIZED_WEEKS,
    loads.WIDE_VALUES,
    QUARANTINED_LINES,
)
_EXEMPT_TABLES = (
    ERASED_PHONES,
    history.USAGE_TYPES,
    history.MERGED_FILES,
    history.MERGE_STATE,
    loads.METRICS,
    loads.BAD_LOOKUP_IDS,
    QUARANTINED_FILES,
)


def erase_phones(
    warehouse: Warehouse, requests: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Delete all rows for each requested ``cell_phone_number``, in any format, and return an audit summary.

    Other rows keep their values and keys, and tables with no matching rows are not rewritten. The summary has one row
    per stored table, with its erased and retained rows, distinct phones and, for raw usage and the fact table, revenue.
    Tables owned by other jobs, such as streams, are skipped and listed in a warning.
    """
    suppress_phones(warehouse, requests)
    tables = [
        *filter(warehouse.exists, (*LAYER_TABLES, *_AUXILIARY_TABLES)),
        *list_file_staging_tables(warehouse),
    ]
    if skipped_folders := warehouse.folder_names() - {
        table.name for table in (*tables, *_EXEMPT_TABLES)
    }:
        log.warning(
            "These folders of the warehouse were not searched for erased phones: %s",
            sorted(skipped_folders),
        )
    if not tables:
        raise ValueError(
            f"No refresh has filled {warehouse.folder}, so nothing was erased"
        )
    summaries = run_concurrently(
        warehouse.spark,
        *[partial(_erase_from_table, warehouse, table, rules) for table in tables],
    )
    loads.validate_fact_foreign_key(warehouse.read(FACT), warehouse.read(DIMENSION))
    return union_by_name(summaries)


def _erase_from_table(warehouse: Warehouse, table: Table, rules: Rules) -> DataFrame:
    """Erase matching rows from one table and return its summary. Erased revenue is the drop in the table's total."""
    get_revenue = partial(_stored_revenue, warehouse, table, rules)
    counts, revenue_before = run_concurrently(
        warehouse.spark,
        lambda: materialize(_count_erased_and_retained(warehouse, table)),
        get_revenue,
    )
    revenue_after = revenue_before
    if counts.first().erased_rows:
        warehouse.retain(
            table, _flag_erased_rows(warehouse, table).filter("NOT is_erased")
        )
        revenue_after = get_revenue()
    warehouse.empty_spare_copy(table)
    return counts.withColumns(
        {
            "erased_revenue": (revenue_before - revenue_after).cast(AMOUNT_SUM_TYPE),
            "kept_revenue": revenue_after,
        }
    )


def _phone_column(table: Table) -> Column:
    if table == loads.WIDE_VALUES:
        return when(col("stage") == DIMENSION.name, col("row_key"))
    return resolve_phone_column(table.columns)


def _flag_erased_rows(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read the table and add an ``is_erased`` flag."""
    df = warehouse.read(table)
    if table == QUARANTINED_LINES:
        return flag_erased_lines(warehouse, df, ["table_name", "file_name", "line_no"])
    return flag_erased(warehouse, df, _phone_column(table))


def _count_erased_and_retained(warehouse: Warehouse, table: Table) -> DataFrame:
    """Count erased and retained rows and phones. Rows are pre-aggregated by phone so each phone is looked up once."""
    if table == QUARANTINED_LINES:
        flagged = _flag_erased_rows(warehouse, table).selectExpr(
            "is_erased", "NULL AS phone", "1 AS row_count"
        )
    else:
        phone_counts = (
            warehouse.read(table)
            .groupBy(_phone_column(table).alias("phone"))
            .agg(count("*").alias("row_count"))
        )
        flagged = flag_erased(warehouse, phone_counts, col("phone"))
    measures = {
        "rows": "coalesce(sum(row_count) {where}, 0)",
        "phones": "count(phone) {where}",
    }
    filter_clauses = {
        "erased": "FILTER (WHERE is_erased)",
        "kept": "FILTER (WHERE NOT is_erased)",
    }
    agg_exprs = [
        f"{template.format(where=filter_clause)} AS {status}_{measure}"
        for measure, template in measures.items()
        for status, filter_clause in filter_clauses.items()
    ]
    return flagged.selectExpr(f"'{table.name}' AS table_name", *agg_exprs)


def _stored_revenue(warehouse: Warehouse, table: Table, rules: Rules) -> Column:
    """Return the exact revenue currently in raw usage or the fact table as a literal, or null for other tables."""
    df = warehouse.read(table)
    if REVENUE in table.columns:
        # Counting identical strings is cheaper than parsing every row and summing high-precision decimals.
        df = df.groupBy(REVENUE).count()
        revenue = parse_amount(REVENUE, rules.decimal_comma) * col("count")
    elif table == FACT:
        revenue = col("total_revenue")
    else:
        return lit(None).cast(AMOUNT_SUM_TYPE)
    return lit(df.agg(F.sum(revenue)).first()[0] or 0).cast(AMOUNT_SUM_TYPE)
