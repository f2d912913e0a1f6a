"""Tests for erasing subscribers from a warehouse, using synthetic data."""

from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.deliveries import FIRST_DELIVERY, USAGE_HEADER, write_delivery
from tests.executed_plans import collect_plan_metrics
from tollbook.cli import main
from tollbook.plans.erasure import erase_phones
from tollbook.plans.history import MERGED_USAGE, USAGE
from tollbook.plans.refresh import refresh_from_files
from tollbook.rules import Rules
from tollbook.schemas import AUDIT, FACT
from tollbook.session import materialize

# The second phone number in other formats: a master with an oversized value, an undated event and a rejected line.
EXTRA_SUBJECT_FILES = {
    "subscribers/subscribers_a_2.csv": f"Cell;Name\n+27 900000002;{'B' * 101}\n",
    "usage/two.csv": USAGE_HEADER
    + "0900000002;1;2.5;never\n27900000002;1;1;6/1/2025;extra\n;1;4;never\n1;2;3;4;5\n",
}


def find_tables_containing(text: str, warehouse_dir: Path) -> set[str]:
    files = [
        file
        for file in warehouse_dir.rglob("*.parquet")
        if text in str(pq.ParquetFile(file).read().to_pylist())
    ]
    return {
        file.relative_to(warehouse_dir).parts[0].removesuffix(".alternate")
        for file in files
    }


def test_erased_phone_is_purged_and_not_reingested(spark, warehouse, tmp_path, caplog):
    input_dirs = write_delivery(tmp_path, FIRST_DELIVERY | EXTRA_SUBJECT_FILES)
    warehouse_dir = tmp_path / "warehouse"
    refresh_from_files(
        warehouse, input_dirs, str(tmp_path / "exports"), keep_usage=True
    )
    assert {
        "usage",
        "usage_totals",
        "wide_values",
        "quarantined_lines",
    } < find_tables_containing("900000002", warehouse_dir)

    requests_df = spark.createDataFrame(
        [("27 900 000 002",), ("900000002",), ("",), (None,)],
        "cell_phone_number STRING",
    )
    summary = {
        row[0]: row[1:] for row in erase_phones(warehouse, requests_df).collect()
    }
    assert summary["usage"] == (2, 5, 1, 5, 32.5, 124)
    assert summary["audit"] == (2, 3, 1, 3, None, None)
    assert summary["fact"] == (1, 3, 1, 3, 30, 90)
    assert sorted(row.unique_id for row in warehouse.read(AUDIT).collect()) == [1, 4, 5]
    assert sorted(row.fact_id for row in warehouse.read(FACT).collect()) == [1, 3, 4]
    assert find_tables_containing("900000002", warehouse_dir) == {"erased_phones"}
    assert "not searched" not in caplog.text

    def find_non_empty_files():
        return {
            file
            for file in warehouse_dir.rglob("*.parquet")
            if pq.ParquetFile(file).metadata.num_rows
        }

    files_before = find_non_empty_files()
    (tmp_path / "requests.txt").write_text("0900000002\n\n")
    main(
        [
            "erase",
            f"--warehouse={warehouse_dir}",
            f"--phones={tmp_path / 'requests.txt'}",
        ]
    )
    assert find_non_empty_files() == files_before

    report_df = refresh_from_files(warehouse, input_dirs, str(tmp_path / "exports"))
    assert sorted(row.first_name for row in report_df.collect()) == ["Ana", "Di", "Ed"]
    assert find_tables_containing("900000002", warehouse_dir) == {"erased_phones"}


@pytest.fixture
def events(spark):
    """Return six charges, each repeated 100 times, for two phone numbers written in three formats."""
    charges = [("900000002", "0.10005"), ("+27900000002", "1,5"), ("900000002", None)]
    charges += [
        ("0900000001", "0.10005"),
        ("0900000001", "-99999999999999.9999"),
        ("0900000001", "n/a"),
    ]
    return spark.createDataFrame(
        charges * 100, "msisdn STRING, usage_event_revenue STRING"
    )


@pytest.fixture
def second_phone(spark):
    return spark.sql("SELECT '0900000002' AS cell_phone_number")


def test_erasure_summary_looks_up_each_phone_once_and_keeps_totals_exact(
    warehouse, events, second_phone, monkeypatch
):
    join_row_counts = []

    def materialize_spy(df):
        join_row_counts.extend(
            collect_plan_metrics(df, "BroadcastHashJoin", "numOutputRows")
        )
        return materialize(df)

    monkeypatch.setattr("tollbook.plans.erasure.materialize", materialize_spy)
    warehouse.reload(USAGE, events)
    summary_df = erase_phones(warehouse, second_phone, Rules(decimal_comma=True))
    assert summary_df.collect() == [
        ("usage", 300, 300, 1, 1, Decimal("160.01"), Decimal("-9999999999999989.98"))
    ]
    assert join_row_counts == [2]


def test_rewrites_partition_without_shuffle(warehouse, events, second_phone, configure):
    configure("spark.sql.files.maxPartitionBytes", "1m")
    warehouse.reload_partition(MERGED_USAGE, events.repartition(3), 1)
    erase_phones(warehouse, second_phone)
    remaining_df = warehouse.read(MERGED_USAGE)
    assert remaining_df.groupBy("msisdn", "merge_no").count().collect() == [
        ("0900000001", 1, 300)
    ]
    assert len(remaining_df.inputFiles()) == 3
