"""Tests for full and incremental loads: idempotency, failure recovery and the resulting table state."""

from decimal import Decimal

import pytest

from tests.comparing import assert_same_rows
from tollbook.plans import history, incremental, loads
from tollbook.plans.deliveries import IncrementalRefresh
from tollbook.plans.refresh import RefreshStopped, refresh_tables
from tollbook.rules import Rules
from tollbook.schemas import AUDIT, DIMENSION, FACT, USAGE_FIELDS
from tollbook.sources.warehouse import Warehouse
from tollbook.subscribers.cleaning import clean_records
from tollbook.usage.qualification import qualifying_weeks


def test_stop_requested_during_fact_preparation_aborts_refresh(
    warehouse, awkward, monkeypatch
):
    stop_requests = []

    def prepare_and_request_stop(*args, prepare=loads.prepare_fact):
        stop_requests.append(DIMENSION)
        return prepare(*args)

    monkeypatch.setattr(loads, "prepare_fact", prepare_and_request_stop)
    inputs = (awkward.raw_subscribers, awkward.raw_usage, awkward.lookup)
    with pytest.raises(RefreshStopped, match="dimension table"):
        refresh_tables(
            warehouse, *inputs, stop_before=lambda table: table in stop_requests
        )
    assert [warehouse.exists(table) for table in (AUDIT, DIMENSION, FACT)] == [
        True,
        False,
        False,
    ]


def test_dimension_merge_is_order_independent_and_idempotent(spark, warehouse, awkward):
    dimension = incremental.MergedDimension(warehouse)
    for source in "CABA":
        dimension.merge(awkward.subscribers.filter(f"source_system_name = '{source}'"))
    assert_same_rows(dimension.read().select(DIMENSION.columns), awkward.dimension)
    assert_same_rows(
        spark.table(warehouse.sql_name("merged_dimension")).select(DIMENSION.columns),
        awkward.dimension,
    )


def test_increment_aggregates_and_joins_only_affected_phone(
    spark, warehouse, awkward, monkeypatch
):
    dimension_df = spark.range(9).selectExpr(
        "string(id) AS cell_phone_number", "'Port' AS region"
    )
    fact = incremental.WeeklyFact(warehouse, dimension_df, awkward.lookup)
    captured_totals = []
    initial_rows = [
        (str(phone), "1", "40", day)
        for phone in range(9)
        for day in ("2025-01-05", "2025-01-12")
    ]
    fact.merge(spark.createDataFrame(initial_rows, USAGE_FIELDS), increment_id=0)
    unaffected_files = {
        file for file in fact.read().inputFiles() if "2025-01-12" in file
    }

    def spy_qualifying_weeks(totals_df, *args):
        captured_totals.extend(
            totals_df.select("cell_phone_number", "total_revenue").collect()
        )
        return qualifying_weeks(totals_df, *args)

    monkeypatch.setattr(incremental, "qualifying_weeks", spy_qualifying_weeks)
    fact.merge(
        spark.createDataFrame([("3", "1", "-15", "2025-01-04")], USAGE_FIELDS),
        increment_id=1,
    )
    assert captured_totals == [("3", 25)]
    assert fact.read().count() == 17 and unaffected_files < set(
        fact.read().inputFiles()
    )


def test_fact_merge_is_idempotent(warehouse, awkward):
    fact = incremental.WeeklyFact(warehouse, awkward.dimension, awkward.lookup)
    for increment_id, predicate in (
        (0, "record_id < 1500"),
        (1, "record_id >= 1500"),
        (1, "record_id >= 1500"),
    ):
        fact.merge(awkward.raw_usage.filter(predicate), increment_id)
    assert_same_rows(fact.read(), awkward.qualifying_weeks)


def test_corrected_increment_removes_stale_weeks(spark, warehouse, awkward):
    fact = incremental.WeeklyFact(warehouse, awkward.dimension, awkward.lookup)
    for day in ("2025-01-05", "2025-01-12"):
        fact.merge(
            spark.createDataFrame([("", "1", "40", day)], list(USAGE_FIELDS)),
            increment_id=0,
        )
    assert [str(row.reporting_date) for row in fact.read().collect()] == ["2025-01-12"]


def test_correction_retried_after_partial_failure_removes_stale_weeks(
    spark, warehouse, awkward, monkeypatch
):
    fact = incremental.WeeklyFact(warehouse, awkward.dimension, awkward.lookup)
    original_df, corrected_df = (
        spark.createDataFrame([("", "1", "40", day)], USAGE_FIELDS)
        for day in ("5/1/2025", "12/1/2025")
    )
    fact.merge(original_df, increment_id=0)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Warehouse, "reload_dates", lambda *_args: 1 / 0)
        fact.merge(corrected_df, increment_id=0)
    fact.merge(corrected_df, increment_id=0)
    assert [str(row.reporting_date) for row in fact.read().collect()] == ["2025-01-12"]


def test_historical_weeks_reflect_late_subscriber_insert_delete_and_update(
    spark, warehouse, awkward
):
    usage_df = spark.createDataFrame([("1", "1", "40", "2025-01-05")], USAGE_FIELDS)

    def ingest_and_get_regions(delivery_no, phone, source, region):
        subscriber_df = spark.createDataFrame(
            [(source, delivery_no, phone, region, "", "")],
            [
                "source_system_name",
                "uniqueid",
                "cell_phone_number",
                "region",
                "date_of_birth",
                "sim_activation_date",
            ],
        )
        new_usage_df = usage_df if delivery_no == 0 else usage_df.limit(0)
        IncrementalRefresh(warehouse).take_in(
            delivery_no, clean_records(subscriber_df), new_usage_df, awkward.lookup
        )
        return [
            row.region for row in warehouse.read(incremental.FACT_BY_WEEK).collect()
        ]

    assert ingest_and_get_regions(0, "2", "C", "Hill") == []
    assert ingest_and_get_regions(1, "1", "C", "Hill") == ["Hill"]
    assert ingest_and_get_regions(1, "3", "C", "Hill") == []
    assert ingest_and_get_regions(2, "1", "C", "Hill") == ["Hill"]
    assert ingest_and_get_regions(3, "1", "A", "Port") == ["Port"]
    for out_of_order_no in (2, 5):
        with pytest.raises(ValueError, match="out of turn"):
            ingest_and_get_regions(out_of_order_no, "1", "A", "Port")


def test_rejects_delivery_after_incomplete_load_or_rule_change(
    warehouse, awkward, monkeypatch
):
    delivery = (awkward.subscribers, awkward.raw_usage, awkward.lookup)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Warehouse, "reload_dates", lambda *_args: 1 / 0)
        IncrementalRefresh(warehouse).take_in(0, *delivery)
    with pytest.raises(ValueError, match="not complete"):
        IncrementalRefresh(warehouse).take_in(1, *delivery)

    IncrementalRefresh(warehouse).take_in(0, *delivery)
    with pytest.raises(ValueError, match="other rules"):
        IncrementalRefresh(warehouse, Rules(threshold=Decimal(50))).take_in(
            1, *delivery
        )
    assert_same_rows(warehouse.read(incremental.FACT_BY_WEEK), awkward.qualifying_weeks)


def test_decimal_comma_recovery_is_idempotent_and_rewrites_only_affected_weeks(
    spark, warehouse, awkward
):
    amounts_by_day = {
        "2025-01-05": ["40"],
        "2025-01-12": ["40", "-20,5"],
        "2025-01-19": ["20", "12,50"],
    }
    usage_df = spark.createDataFrame(
        [
            ("", "1", amount, day)
            for day, amounts in amounts_by_day.items()
            for amount in amounts
        ],
        list(USAGE_FIELDS),
    )
    fact = incremental.WeeklyFact(warehouse, awkward.dimension, awkward.lookup)
    fact.merge(usage_df, increment_id=0)
    unaffected_files = {
        file for file in fact.read().inputFiles() if "2025-01-05" in file
    }
    for _run in range(2):
        fact.recover_decimal_commas(usage_df)
    weekly_df = fact.read().selectExpr(
        "string(reporting_date)", "string(total_revenue)", "total_call_count"
    )
    assert sorted(weekly_df.collect()) == [
        ("2025-01-05", "40.00", 1),
        ("2025-01-19", "32.50", 2),
    ]
    assert unaffected_files and unaffected_files < set(fact.read().inputFiles())
