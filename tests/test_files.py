"""Tests for file ingestion and exports, using synthetic data."""

import csv
import gzip
import re
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from tollbook.campaign.report import REPORT_HEADERS, export_report, build_ordered_report
from tollbook.schemas import LINES_SCHEMA
from tollbook.session import materialize
from tollbook.sources.delimited import (
    LOOKUP_FILE_SPEC,
    QUARANTINED_FILES,
    QUARANTINED_LINES,
    USAGE_FILE_SPEC,
)
from tollbook.sources.export import export_delimited, read_delimited
from tollbook.sources.lines import describe_blocks, read_lines, scan_text, write_lines
from tollbook.sources.staging import (
    UnusableDeliveryError,
    file_staging,
    load_files,
    stage_subscriber_files,
)

USAGE_HEADER = "MSISDN;USAGE_EVENT_TYPE_ID;USAGE_EVENT_REVENUE;USAGE_EVENT_DATE_TIME"


def write_delivery(folder: Path, **files: str) -> str:
    folder.mkdir()
    for name, content in files.items():
        (folder / f"{name}.csv").write_bytes(content.encode())
    return str(folder)


def test_read_lines_preserves_line_numbers_across_file_splits(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "4096")
    unix_lines = [
        "" if line_no % 50 == 0 else f"line {line_no}" for line_no in range(1, 5001)
    ]
    folder = write_delivery(
        tmp_path / "in", unix="\n".join(unix_lines) + "\n", windows="a\r\n\r\nb"
    )
    (tmp_path / "in" / "packed a+b.csv.gz").write_bytes(gzip.compress(b"x\ny\n"))
    files = {
        "unix.csv": unix_lines,
        "windows.csv": ["a", "", "b"],
        "packed a+b.csv.gz": ["x", "y"],
    }
    expected = [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    assert sorted(read_lines(spark, folder).collect()) == sorted(expected)


def test_read_lines_distinguishes_files_by_relative_path(spark, tmp_path):
    for day in ("monday", "tuesday"):
        write_delivery(tmp_path / day, usage=day)
    expected = [("monday/usage.csv", 1, "monday"), ("tuesday/usage.csv", 1, "tuesday")]
    assert sorted(read_lines(spark, f"{tmp_path}/").collect()) == expected
    assert sorted(read_lines(spark, f"{tmp_path}/*day/usage*").collect()) == expected
    assert read_lines(spark, f"{tmp_path}/monday/usage.csv").collect() == [
        ("usage.csv", 1, "monday")
    ]


def test_large_file_round_trips_through_multiple_part_files(
    spark, tmp_path, as_on_a_cluster
):
    lines = spark.range(1, 2001).selectExpr(
        "'big=é.csv' AS file_name", "id AS line_no", "hex(hash(id)) AS line_text"
    )
    write_lines(lines, str(tmp_path / "out"))
    assert len(list(tmp_path.glob("out/*/part-*"))) > 1
    assert sorted(read_lines(spark, str(tmp_path / "out")).collect()) == lines.collect()


def test_special_file_names_round_trip(spark, tmp_path):
    names = [
        "",
        "..",
        "_hidden",
        "a/b",
        "a.csv",
        "A.csv",
        "a:*?\n",
        "__HIVE_DEFAULT_PARTITION__",
        "通話" * 100,
    ]
    rows = [
        (name, line_no, f"{9 - line_no}") for line_no in (3, 1, 2) for name in names
    ]
    write_lines(spark.createDataFrame(rows, LINES_SCHEMA), str(tmp_path / "out"))
    assert sorted(read_lines(spark, str(tmp_path / "out")).collect()) == sorted(rows)


def test_rejected_files_and_lines_are_quarantined_once(warehouse, tmp_path):
    usage_dir = write_delivery(
        tmp_path / "usage",
        good=f"{USAGE_HEADER}\n007;NA\n1;2;3;4;5\n",
        bad="MSISDN;AMOUNT\n1;2\n",
    )
    lookup_dir = write_delivery(tmp_path / "lookup", wide="a;b;c\n1;2;3\n")
    for _run in range(2):
        assert load_files(warehouse, usage_dir, USAGE_FILE_SPEC).collect() == [
            ("good.csv", 2, "007", "NA", "", "")
        ]
        assert load_files(warehouse, lookup_dir, LOOKUP_FILE_SPEC).collect() == []
    assert sorted(warehouse.read(QUARANTINED_LINES).collect()) == [
        ("usage_lines", "bad.csv", 2, "1;2", "missing_column"),
        ("usage_lines", "good.csv", 3, "1;2;3;4;5", "extra_fields"),
    ]
    assert sorted(warehouse.read(QUARANTINED_FILES).collect()) == [
        ("lookup_lines", "wide.csv", 3, None, 1, "wrong_column_count"),
        ("usage_lines", "bad.csv", 2, "USAGE_EVENT_TYPE_ID", 1, "missing_column"),
    ]


def test_staging_is_idempotent(warehouse, tmp_path):
    folder = write_delivery(
        tmp_path / "in",
        subscribers_b_2="Cell\n03\n",
        subscribers_b_1="Cell\n01\n01\n",
        other="Cell\n9\n",
    )
    for _run in range(2):
        staged = stage_subscriber_files(warehouse, folder).select(
            "source_system_name", "uniqueid", "cell_phone_number"
        )
        assert sorted(staged.collect()) == [
            ("B", 1, "01"),
            ("B", 2, "01"),
            ("B", 3, "03"),
        ]


def test_staging_loads_nested_files_and_quarantines_unknown_sources(
    warehouse, tmp_path
):
    (tmp_path / "in").mkdir()
    write_delivery(
        tmp_path / "in" / "week6", subscribers_a="Cell\n01\n", clients="Cell\n02\n"
    )
    write_delivery(tmp_path / "in" / "subscribers_b", export="Cell\n03\n")
    staged = stage_subscriber_files(warehouse, str(tmp_path / "in")).select(
        "source_system_name", "file_name"
    )
    assert sorted(staged.collect()) == [
        ("A", "week6/subscribers_a.csv"),
        ("B", "subscribers_b/export.csv"),
    ]
    quarantined = warehouse.read(QUARANTINED_FILES).select(
        "file_name", "data_lines", "reason"
    )
    assert quarantined.collect() == [("week6/clients.csv", 1, "no_source_system")]


@pytest.mark.parametrize("name", ["clients", "_subscribers_a"])
def test_unusable_delivery_does_not_overwrite_populated_tables(
    warehouse, tmp_path, name
):
    unusable_dir = write_delivery(tmp_path / "unusable", **{name: "Cell\n02\n"})
    assert stage_subscriber_files(warehouse, unusable_dir).collect() == []
    stage_subscriber_files(
        warehouse, write_delivery(tmp_path / "good", subscribers_a="Cell\n01\n")
    )
    with pytest.raises(UnusableDeliveryError, match=name):
        stage_subscriber_files(warehouse, unusable_dir)
    assert warehouse.read(file_staging("A")).count() == 1


@pytest.mark.parametrize("pattern", ["", "/*"])
def test_hidden_files_are_quarantined_and_marker_files_ignored(
    warehouse, tmp_path, pattern
):
    folder = write_delivery(
        tmp_path / "in",
        one=f"{USAGE_HEADER}\n1;2;50;4\n",
        _two=f"{USAGE_HEADER}\n1;2;7;4\n",
    )
    write_delivery(tmp_path / "in" / "late", **{".three": USAGE_HEADER})
    (tmp_path / "in" / "_SUCCESS").touch()
    assert [
        row.file_name
        for row in load_files(warehouse, folder + pattern, USAGE_FILE_SPEC).collect()
    ] == ["one.csv"]
    quarantined = warehouse.read(QUARANTINED_FILES).select("file_name", "reason")
    assert sorted(quarantined.collect()) == [
        ("_two.csv", "hidden_name"),
        ("late/.three.csv", "hidden_name"),
    ]


def test_repeated_header_is_treated_as_data(warehouse, tmp_path):
    folder = write_delivery(
        tmp_path / "in", joined=f"{USAGE_HEADER}\n1\n{USAGE_HEADER}\n"
    )
    assert sorted(
        row[1:3] for row in load_files(warehouse, folder, USAGE_FILE_SPEC).collect()
    ) == [(2, "1"), (3, "MSISDN")]


def test_text_plans_avoid_sort_aggregates_rescans_and_shuffles(
    spark, warehouse, tmp_path, capsys
):
    folder = write_delivery(tmp_path / "in", one=f"{USAGE_HEADER}\n1;2;3;4\n")
    describe_blocks(scan_text(spark, folder)).explain()
    assert "SortAggregate" not in capsys.readouterr().out
    load_files(warehouse, folder, USAGE_FILE_SPEC).explain()
    assert re.findall(r"FileScan text|\w*Exchange", capsys.readouterr().out) == [
        "FileScan text",
        "BroadcastExchange",
    ]


def test_text_is_shuffled_once_above_broadcast_limit(
    warehouse, tmp_path, as_on_a_cluster, monkeypatch, capsys
):
    monkeypatch.setattr(
        "tollbook.sources.lines.materialize", lambda df: df.explain() or materialize(df)
    )
    loaded = load_files(
        warehouse,
        write_delivery(tmp_path / "in", one=f"{USAGE_HEADER}\n1;2;3;4\n1;2;3;4;5"),
        USAGE_FILE_SPEC,
    )
    assert re.findall(r"FileScan text|Exchange", capsys.readouterr().out) == [
        "Exchange",
        "FileScan text",
        "Exchange",
    ]
    loaded.explain()
    assert not re.search("FileScan text|Exchange", capsys.readouterr().out)
    assert (loaded.count(), warehouse.read(QUARANTINED_LINES).first().line_no) == (1, 3)


def test_changed_file_splits_raise_instead_of_dropping_lines(
    spark, tmp_path, configure
):
    lines = read_lines(spark, write_delivery(tmp_path / "in", long="line\n" * 5000))
    configure("spark.sql.files.maxPartitionBytes", "4096")
    with pytest.raises(SparkRuntimeException, match="other blocks"):
        lines.collect()


def test_export_preserves_report_order_across_part_files(
    awkward, tmp_path, as_on_a_cluster
):
    report = build_ordered_report(awkward.qualifying_weeks, awkward.dimension)
    part_files = sorted(
        Path(export_report(report, str(tmp_path / "new" / "folder"))).glob("part-*")
    )
    exported = []
    for part_file in part_files:
        with part_file.open(newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file)
        assert header == list(REPORT_HEADERS.values())
        exported += rows
    assert len(part_files) > 1
    assert exported == [
        ["" if value is None else str(value) for value in row[1:]]
        for row in sorted(report.collect())
    ]


def test_empty_export_is_skipped_and_preserves_previous_export(spark, tmp_path, caplog):
    df = spark.createDataFrame(
        [("007", ' a,"b" '), ("NA", "")], "phone STRING, name STRING"
    )
    previous_path = export_delimited(df, str(tmp_path), "list", upper_case_headers=True)
    assert export_delimited(df.filter("false"), str(tmp_path), "list") is None
    assert "skipped" in caplog.text
    assert list(tmp_path.iterdir()) == [Path(previous_path)]
    assert read_delimited(spark, previous_path).columns == ["PHONE", "NAME"]
    assert sorted(read_delimited(spark, previous_path).collect()) == df.collect()
