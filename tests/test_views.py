"""Tests that warehouse views use materialized totals only while they are up to date. Uses synthetic subscribers."""

import pytest
from pyspark.sql.functions import lit

from tests.deliveries import FIRST_DELIVERY, USAGE_HEADER, write_delivery
from tests.executed_plans import collect_plan_metrics
from tollbook.plans import views
from tollbook.plans.history import USAGE, USAGE_TOTALS, USAGE_TYPES
from tollbook.plans.refresh import refresh_from_files
from tollbook.rules import Rules


@pytest.fixture
def refreshed(warehouse, tmp_path):
    folders = write_delivery(
        tmp_path,
        FIRST_DELIVERY
        | {"usage/comma.csv": USAGE_HEADER + "900000001;2;1,50;7/1/2025\n"},
    )
    refresh_from_files(warehouse, folders, str(tmp_path / "exports"), keep_usage=True)
    return warehouse


def first_week(warehouse):
    """Return the revenue, call count and SMS count for the first phone's only week."""
    weekly_df = warehouse.spark.table(warehouse.sql_name(views.FACT_VIEW)).filter(
        "cell_phone_number_fk = '0900000001'"
    )
    (row,) = weekly_df.select(
        "total_revenue", "total_call_count", "total_sms_count"
    ).collect()
    return row


def test_usage_is_rescanned_only_when_totals_are_missing(spark, refreshed):
    fact_df = spark.table(refreshed.sql_name(views.FACT_VIEW))
    rows_read = collect_plan_metrics(
        fact_df,
        f"Scan parquet spark_catalog.{refreshed.database}.usage",
        "numOutputRows",
    )
    # The scans read none of the six events, both usage types, and five weekly totals.
    assert rows_read == [0, 2, 5]
    assert first_week(refreshed) == (30, 1, 1)

    refreshed.reload(USAGE_TOTALS, refreshed.read(USAGE_TOTALS).limit(0))
    assert first_week(refreshed) == (30, 1, 1)


def test_report_scans_audit_table_once(spark, refreshed):
    report_df = spark.table(refreshed.sql_name(views.REPORT_VIEW))
    assert collect_plan_metrics(
        report_df,
        f"Scan parquet spark_catalog.{refreshed.database}.audit",
        "numOutputRows",
    ) == [4]


def test_views_reflect_appended_and_corrected_usage(refreshed):
    refreshed.append(USAGE, refreshed.read(USAGE).filter("usage_event_type_id = '1'"))
    assert first_week(refreshed) == (60, 2, 1)

    refreshed.reload(
        USAGE, refreshed.read(USAGE).withColumn("usage_event_revenue", lit("11"))
    )
    assert first_week(refreshed) == (33, 2, 1)


def test_views_reflect_rule_and_label_changes(refreshed):
    views.define_views(refreshed, Rules(decimal_comma=True))
    assert first_week(refreshed) == (31.5, 1, 1)

    views.define_views(refreshed)
    refreshed.reload(
        USAGE_TYPES, refreshed.read(USAGE_TYPES).withColumn("usage_type", lit("SMS"))
    )
    assert first_week(refreshed) == (30, 0, 2)
