"""Tests for incremental file merges after a full warehouse refresh, using synthetic subscribers."""

import pytest

from tests.deliveries import FIRST_DELIVERY, USAGE_HEADER, write_delivery
from tests.executed_plans import count_rows_read
from tollbook.cli import main
from tollbook.plans import merging, views
from tollbook.plans.refresh import refresh_from_files
from tollbook.schemas import AUDIT, DIMENSION, FACT
from tollbook.session import materialize
from tollbook.sources.delimited import QUARANTINED_LINES
from tollbook.sources.export import read_delimited

# Ana's new record ties with her master record, and a refund disqualifies her week. Bo changes region, Cy is a new
# subscriber, and Di has additional usage.
SECOND_DELIVERY = {
    "subscribers/subscribers_a_2.csv": "Cell;Name;City\n900000001;Later;Port\n900000002;Bob;Dale\n900000003;Cy;Port\n",
    "usage/two.csv": USAGE_HEADER
    + "900000001;1;-0.01;7/1/2025\n"
    + "900000004;2;15;13/1/2025\n" * 2
    + "1;2;3;4;5\n",
}


def test_merge_recovers_from_partial_failure_and_is_idempotent(
    spark, warehouse, tmp_path, monkeypatch
):
    def read_view(name):
        return spark.table(warehouse.sql_name(name))

    def snapshot_tables():
        return {
            table: sorted(warehouse.read(table).collect())
            for table in (AUDIT, DIMENSION, FACT)
        }

    def fail_on_fact_reload(table, df, original_reload=warehouse.reload):
        if table == FACT:
            raise OSError("disk full")
        original_reload(table, df)

    refresh_from_files(
        warehouse,
        write_delivery(tmp_path, FIRST_DELIVERY),
        str(tmp_path / "first"),
        keep_usage=True,
    )
    previous_report = materialize(read_view(views.REPORT_VIEW))
    folders = write_delivery(tmp_path / "next", SECOND_DELIVERY)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(warehouse, "reload", fail_on_fact_reload)
        merging.merge_files(warehouse, folders.subscribers, folders.usage)

    path_args = [
        f"--subscribers={folders.subscribers}",
        f"--usage={folders.usage}",
        f"--exports={tmp_path / 'exports'}",
    ]
    main(
        [
            "update",
            f"--warehouse={warehouse.folder}",
            *path_args,
            "--upper-case-headers",
        ]
    )
    changes = merging.diff_reports(previous_report, read_view(views.REPORT_VIEW))
    assert sorted(
        changes.select(
            "first_name", "reporting_date", "region", "report_change"
        ).collect()
    ) == [
        ("Bob", "20250112", "Dale", "restated"),
        ("Cy", "20250112", "Port", "new"),
        ("Di", "20250112", "Port", "same"),
        ("Di", "20250119", "Port", "new"),
        ("Ed", "20250112", "Port", "same"),
    ]
    tables = snapshot_tables()
    assert [row.first_name for row in tables[AUDIT] if not row.is_master_record] == [
        "Bo",
        "Later",
    ]
    assert [(row.fact_id, int(row[1][-1])) for row in tables[FACT]] == [
        (2, 2),
        (3, 4),
        (4, 5),
        (5, 3),
        (6, 4),
    ]
    assert sorted(read_view(views.FACT_VIEW).collect()) == sorted(
        row[1:] for row in tables[FACT]
    )
    assert sorted(read_view(views.DIMENSION_VIEW).collect()) == tables[DIMENSION]
    assert [row.line_text for row in warehouse.read(QUARANTINED_LINES).collect()] == [
        "1;2;3;4;5"
    ]
    assert [
        row.TOTAL_REVENUE
        for row in read_delimited(spark, f"{tmp_path}/exports/*").collect()
    ] == ["30.00"] * 5

    merging.merge_files(warehouse, folders.subscribers, folders.usage)
    assert snapshot_tables() == tables


def test_merge_scans_stored_totals_once(spark, warehouse, tmp_path):
    unmatched_usage = USAGE_HEADER + "".join(
        f"8{number:08};1;1;6/1/2025\n" for number in range(5000)
    )
    initial_folders = write_delivery(
        tmp_path, FIRST_DELIVERY | {"usage/strangers.csv": unmatched_usage}
    )
    refresh_from_files(
        warehouse, initial_folders, str(tmp_path / "first"), keep_usage=True
    )
    folders = write_delivery(tmp_path / "next", SECOND_DELIVERY)
    assert (
        5000
        < count_rows_read(
            spark,
            lambda: merging.merge_files(warehouse, folders.subscribers, folders.usage),
        )
        < 6000
    )


def test_merge_handles_blank_phones_duplicate_lines_and_empty_subscriber_file(
    spark, warehouse, tmp_path, as_on_a_cluster
):
    def merge_and_get_blank_phone_weeks(name, subscriber_lines, usage_lines):
        files = {
            "subscribers/subscribers_a.csv": "Cell;Name\n" + subscriber_lines,
            "usage/more.csv": USAGE_HEADER + usage_lines,
        }
        folders = write_delivery(tmp_path / name, files)
        merging.merge_files(warehouse, folders.subscribers, folders.usage)
        fact = warehouse.read(FACT).drop("fact_id")
        assert sorted(fact.collect()) == sorted(
            spark.table(warehouse.sql_name(views.FACT_VIEW)).collect()
        )
        blank_phone_weeks = fact.filter("cell_phone_number_fk = ''")
        return sorted(
            blank_phone_weeks.selectExpr(
                "day(reporting_date)", "total_revenue", "region"
            ).collect()
        )

    initial_folders = write_delivery(
        tmp_path,
        FIRST_DELIVERY
        | {"usage/blank.csv": USAGE_HEADER + ";1;30;6/1/2025\n;1;1;13/1/2025\n"},
    )
    refresh_from_files(
        warehouse, initial_folders, str(tmp_path / "first"), keep_usage=True
    )
    usage_lines = ";1;15;13/1/2025\n" * 2 + ";1;99;never\n;;;\n"
    assert merge_and_get_blank_phone_weeks("second", ";Nobody\n" * 2, usage_lines) == [
        (12, 30, None),
        (19, 31, None),
    ]
    assert merge_and_get_blank_phone_weeks("third", "", ";1;-1;6/1/2025\n") == [
        (19, 31, None)
    ]
    assert sorted(
        warehouse.read(AUDIT).select("unique_id", "is_master_record").collect()
    ) == [(key, key != 6) for key in range(1, 7)]


def test_merge_raises_without_stored_usage(warehouse, tmp_path):
    folders = write_delivery(tmp_path, SECOND_DELIVERY)
    with pytest.raises(ValueError, match="kept its usage"):
        merging.merge_files(warehouse, folders.subscribers, folders.usage)
