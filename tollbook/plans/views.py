"""SQL views of the dimension, fact and report, for ad hoc queries that need the latest usage.

The views are not materialized. Their SQL is generated from the same cleaning rules as the DataFrame jobs. They reuse
the weekly totals pre-aggregated by a refresh, as long as the underlying usage, lookup and rules are unchanged.
All other usage is parsed at query time.
"""

from tollbook.functions.dates import compact_date_sql, parse_timestamp_sql, week_end_sql
from tollbook.functions.numbers import parse_amount_sql, parse_whole_number_sql
from tollbook.functions.phones import normalize_phone_sql
from tollbook.functions.text import contains_ignore_case_sql
from tollbook.operators.joins import LOOKUP_SALT_BUCKETS, fits_broadcast
from tollbook.plans.history import (
    MERGED_USAGE,
    SUMMED_USAGE,
    USAGE_TOTALS,
    USAGE_TYPES,
    totals_fingerprint_sql,
)
from tollbook.rules import DEFAULT_RULES, Rules
from tollbook.schemas import (
    AMOUNT_SUM_TYPE,
    AUDIT,
    DIMENSION,
    FACT_REVENUE_TYPE,
    REVENUE,
    TYPE_ID,
    USAGE_FIELDS,
)
from tollbook.sources.warehouse import Warehouse
from tollbook.usage.cleaning import LABEL_KEYWORDS

DIMENSION_VIEW = "current_dimension"
FACT_VIEW = "current_fact"
REPORT_VIEW = "current_report"


def define_views(warehouse: Warehouse, rules: Rules = DEFAULT_RULES) -> None:
    """Define the three views over the warehouse's audit, usage and usage type tables.

    The join strategy is chosen from the lookup's current size, so redefine the views if it grows significantly.
    """
    for table in (AUDIT, SUMMED_USAGE, MERGED_USAGE, USAGE_TYPES, USAGE_TOTALS):
        warehouse.create(table)
    qualifying_sql = _qualifying_query(warehouse, rules)
    queries = {
        DIMENSION_VIEW: _dimension_query(warehouse),
        FACT_VIEW: _fact_query(qualifying_sql),
        REPORT_VIEW: _report_query(qualifying_sql),
    }
    for view, query in queries.items():
        warehouse.define_view(view, query)


def _dimension_query(warehouse: Warehouse) -> str:
    return f"SELECT {', '.join(DIMENSION.columns)} FROM {warehouse.sql_name(AUDIT.name)} WHERE is_master_record"


def _qualifying_query(warehouse: Warehouse, rules: Rules) -> str:
    """Build SQL joining qualifying weeks to their full master record, so one join serves both fact and report."""
    # If the lookup is too large to broadcast, salt the join to mitigate skew from the few common usage types.
    join_hint, num_salts = (
        ("BROADCAST", 1)
        if fits_broadcast(warehouse.read(USAGE_TYPES))
        else ("MERGE", LOOKUP_SALT_BUCKETS)
    )
    usage, merged, totals = (
        warehouse.sql_name(table.name)
        for table in (SUMMED_USAGE, MERGED_USAGE, USAGE_TOTALS)
    )
    fingerprint = (
        "summed_under"
        if "summed_under" in warehouse.spark.table(usage).columns
        else "CAST(NULL AS STRING)"
    )
    fields = ", ".join(USAGE_FIELDS)
    # Fingerprint of the rows whose pre-aggregated totals are still valid, or '' if there are none.
    valid_fingerprint = f"""(
        SELECT coalesce(max(mark), '')
        FROM (SELECT {fingerprint} AS mark FROM {usage} WHERE {fingerprint} IS NOT NULL LIMIT 1)
        WHERE mark = ({totals_fingerprint_sql(warehouse, rules)}) AND EXISTS (SELECT 1 FROM {totals} WHERE merge_no = 0)
    )"""
    return f"""
        WITH unsummed AS (
            SELECT {fields} FROM {usage} WHERE {fingerprint} IS NULL OR {fingerprint} != {valid_fingerprint}
            UNION ALL SELECT {fields} FROM {merged}
        ),
        events AS (
            SELECT {normalize_phone_sql("msisdn")} AS cell_phone_number,
                   {week_end_sql(parse_timestamp_sql("usage_event_date_time"))} AS reporting_date,
                   {parse_whole_number_sql(TYPE_ID)} AS type_id,
                   coalesce({parse_amount_sql(REVENUE, rules.decimal_comma)}, 0) AS revenue,
                   pmod(hash(msisdn, usage_event_date_time), {num_salts}) AS salt
            FROM unsummed
        ),
        labels AS (
            SELECT {parse_whole_number_sql(TYPE_ID)} AS type_id,
                   {contains_ignore_case_sql("usage_type", LABEL_KEYWORDS["is_call"])} AS is_call,
                   {contains_ignore_case_sql("usage_type", LABEL_KEYWORDS["is_sms"])} AS is_sms,
                   explode(sequence(0, {num_salts - 1})) AS salt
            FROM {warehouse.sql_name(USAGE_TYPES.name)}
        ),
        parts AS (
            SELECT /*+ {join_hint}(labels) */
                   cell_phone_number, reporting_date, revenue, if(is_call, 1L, 0L) AS calls, if(is_sms, 1L, 0L) AS sms
            FROM events LEFT JOIN labels USING (type_id, salt)
            UNION ALL
            SELECT cell_phone_number, week_end_date, total_revenue, total_call_count, total_sms_count
            FROM {totals} WHERE merge_no = 0 AND {valid_fingerprint} != ''
        ),
        weeks AS (
            SELECT cell_phone_number,
                   reporting_date,
                   try_cast(sum(revenue) AS {FACT_REVENUE_TYPE}) AS total_revenue,
                   sum(calls) AS total_call_count,
                   sum(sms) AS total_sms_count
            FROM parts
            GROUP BY cell_phone_number, reporting_date
            HAVING count(reporting_date) > 0 AND CAST(sum(revenue) AS {AMOUNT_SUM_TYPE}) >= {rules.threshold:f}
        )
        SELECT * FROM weeks JOIN {warehouse.sql_name(DIMENSION_VIEW)} USING (cell_phone_number)
        WHERE total_revenue IS NOT NULL
    """


def _fact_query(qualifying_sql: str) -> str:
    return f"""
        SELECT cell_phone_number AS cell_phone_number_fk, reporting_date,
               total_revenue, total_call_count, total_sms_count, region
        FROM ({qualifying_sql})
    """


def _report_query(qualifying_sql: str) -> str:
    return f"""
        SELECT {compact_date_sql("fact.reporting_date")} AS reporting_date,
               {compact_date_sql("date_sub(fact.reporting_date, 6)")} AS week_start_date,
               {compact_date_sql("fact.reporting_date")} AS week_end_date,
               region, cell_phone_number, first_name, last_name,
               total_revenue, total_sms_count, total_call_count
        FROM ({qualifying_sql}) AS fact
    """
