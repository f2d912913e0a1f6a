"""Tests for the CLI, using synthetic input files."""

import shutil
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from tests.feeds import write_feeds
from tollbook.cli import main
from tollbook.plans.layers import Layers
from tollbook.sources.export import read_delimited
from tollbook.streaming.launch import JOBS

DELIVERY = {
    "subscribers/subscribers_a.csv": "Cell Number;First Name;Location\n27900000001;Ana;Port\n",
    "subscribers/subscribers_c.csv": "Area;CellNo;FirstName\nHill;0900000001;Cy\n",
    "usage/one.csv": "msisdn;usage_event_type_id;usage_event_revenue;usage_event_date_time\n900000001;1;7,5;6/1/2025",
    "usage/two.csv": "Usage Event Date Time,MSISDN,Usage Event Revenue,Usage Event Type ID\n2025-01-12,900000001,5,2",
    "lookup/types.csv": "No;Label\n1;Call\n2;SMS\n",
}


def build_refresh_command(base_dir: Path) -> list[str]:
    options = ("subscribers", "usage", "lookup", "warehouse", "exports")
    return ["refresh", *[f"--{name}={base_dir / name}" for name in options]]


def copy_feeds_as_folders(source_dir: Path, target_dir: Path) -> str:
    """Copy each feed file into its own directory so that more files can be added later."""
    (target_dir / "usage_files").mkdir(parents=True)
    for file in source_dir.glob("*.parquet"):
        (target_dir / file.name).mkdir()
        shutil.copy(file, target_dir / file.name)
    return str(target_dir)


@pytest.fixture
def growing_dir(awkward_dir, tmp_path) -> str:
    return copy_feeds_as_folders(Path(awkward_dir), tmp_path / "feeds")


@pytest.fixture
def delivered_files(tmp_path) -> None:
    for name, content in DELIVERY.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(content)


def test_repeated_refresh_produces_same_report(spark, tmp_path, delivered_files):
    for _run in range(2):
        main(
            [
                *build_refresh_command(tmp_path),
                "--threshold=12.50",
                "--priority=C=5",
                "--decimal-comma",
            ]
        )
    reports = [
        read_delimited(spark, str(export)).collect()
        for export in (tmp_path / "exports").iterdir()
    ]
    assert (
        reports
        == [
            [
                (
                    "20250112",
                    "20250106",
                    "20250112",
                    "Hill",
                    "0900000001",
                    "Cy",
                    "",
                    "12.50",
                    "1",
                    "1",
                )
            ]
        ]
        * 2
    )


def test_refresh_supports_custom_file_names_in_one_directory(spark, tmp_path, caplog):
    names = [
        "clients.csv",
        "clients_north.csv",
        "calls_1.csv",
        "calls_2.csv",
        "kinds.csv",
    ]
    files = {
        **dict(zip(names, DELIVERY.values(), strict=True)),
        "client list.csv": "Cell\n900000001",
    }
    for name, content in files.items():
        (tmp_path / name).write_text(content)
    paths = {
        "subscribers": "client*",
        "usage": "calls_*",
        "lookup": "kinds.csv",
        "warehouse": "w",
        "exports": "e",
    }
    options = [f"--{option}={tmp_path / path}" for option, path in paths.items()]
    main(
        [
            "refresh",
            *options,
            "--prefix=A=clients",
            "--prefix=C=clients_north",
            "--priority=C=5",
            "--threshold=5",
        ]
    )
    (row,) = read_delimited(spark, str(tmp_path / "e" / "*")).collect()
    assert (row.First_Name, row.Total_Revenue, row.Total_Call_Count) == (
        "Cy",
        "5.00",
        "1",
    )
    assert "client list.csv" in caplog.text


def test_refresh_and_sql_support_extra_source_with_custom_delimiter_and_headers(
    spark, tmp_path, delivered_files
):
    (tmp_path / "subscribers" / "prepaid.csv").write_text(
        "Mobile No,Name\n0900000001,Di\n"
    )
    (tmp_path / "lookup" / "types.csv").write_text("No,Label\n1,Call\n2,SMS\n")
    source_options = [
        "--prefix=D=prepaid",
        "--priority=D=9",
        "--header=cell_phone_number=Mobile_No",
        "--delimiter=,",
    ]
    main(
        [
            *build_refresh_command(tmp_path),
            *source_options,
            "--threshold=5",
            "--keep-usage",
            "--upper-case-headers",
        ]
    )
    (exported,) = read_delimited(spark, str(tmp_path / "exports" / "*")).collect()
    assert (exported.FIRST_NAME, exported.TOTAL_REVENUE, exported.TOTAL_SMS_COUNT) == (
        "Di",
        "5.00",
        "1",
    )

    statement = "SELECT first_name, total_revenue, total_sms_count FROM current_report"
    main(
        [
            "sql",
            statement,
            f"--warehouse={tmp_path / 'warehouse'}",
            "--threshold=5",
            f"--output={tmp_path / 'rows'}",
        ]
    )
    assert spark.read.parquet(str(tmp_path / "rows")).collect() == [("Di", 5, 1)]


def test_merges_second_week_of_delimited_files(spark, tmp_path, delivered_files):
    command = ["merge", *build_refresh_command(tmp_path)[1:-1], "--threshold=5"]
    (tmp_path / "subscribers" / "subscribers_a.csv").write_text(
        "Cell;Name\n900000002;Bo\n900000001;Ana\n"
    )
    main([*command, "--delivery=0"])
    # The new record ties with the master. The earlier delivery wins, even though the new record is first in its file.
    (tmp_path / "subscribers" / "subscribers_a.csv").write_text(
        "Cell;Name\n900000001;Later\n"
    )
    header = DELIVERY["usage/one.csv"].splitlines()[0]
    (tmp_path / "usage" / "one.csv").write_text(f"{header}\n900000001;1;2;7/1/2025")
    (tmp_path / "usage" / "two.csv").write_text(f"{header}\n900000002;1;6;13/1/2025")
    main([*command, "--delivery=1", f"--exports={tmp_path / 'exports'}"])
    report_df = read_delimited(spark, f"{tmp_path}/exports/*").select(
        "Reporting Date", "First_Name", "Total_Revenue"
    )
    assert sorted(report_df.collect()) == [
        ("20250112", "Ana", "7.00"),
        ("20250119", "Bo", "6.00"),
    ]


def test_complete_flag_flushes_pending_alerts(spark, warehouse, tmp_path):
    arrival_time = datetime(2025, 1, 7)
    subscriber = (1, "1", "Ana", "Vek", "Port", None, arrival_time)
    event = (1, "1", "6/1/2025", "1", "50", "f", arrival_time)
    write_feeds(tmp_path, subscribers_c=[subscriber], usage_records=[event])
    command = [
        "stream",
        "alerts",
        f"--data={copy_feeds_as_folders(tmp_path, tmp_path / 'in')}",
        f"--warehouse={warehouse.folder}",
    ]
    for options, expected_count in (([], 0), (["--complete"], 1), (["--complete"], 1)):
        main([*command, *options])
        assert (
            spark.table(warehouse.sql_name("threshold_alerts")).count()
            == expected_count
        )


def test_refresh_fails_on_missing_directory(spark, tmp_path):
    with pytest.raises(AnalysisException):
        main(build_refresh_command(tmp_path))
    assert not (tmp_path / "exports").exists()


def test_lists_queries_with_descriptions(capsys):
    main(["list"])
    assert (
        "executive_summary             Summarise the campaign"
        in capsys.readouterr().out
    )


def test_all_streaming_jobs_can_share_one_warehouse(spark, warehouse, growing_dir):
    jobs_with_streams = [
        build_job(warehouse, Layers(spark, growing_dir)) for build_job in JOBS.values()
    ]
    checkpoints = [
        name for job, streams in jobs_with_streams for name in job.writers(*streams)
    ]
    assert len(checkpoints) == len(set(checkpoints))
