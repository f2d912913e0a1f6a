"""Tests for dumping tables as text and restoring them. The edge-case and malformed values are synthetic."""

import itertools
from datetime import date
from decimal import Decimal

import pytest
from tollbook.plans.transfer import union_core_tables, restore_warehouse
from tollbook.schemas import Table
from tollbook.sources.dumps import InvalidDumpError, read_dump, write_dump

NOTES = Table(
    "notes", "id BIGINT, note STRING, day DATE, is_open BOOLEAN, amount DECIMAL(10,2)"
)
HEADER = "id,note,day,is_open,amount\n"


def test_special_characters_round_trip_across_file_splits(spark, tmp_path, configure):
    fragments = [
        "",
        " ",
        ",",
        '"',
        "\\",
        "n",
        "\n",
        "\r",
        "NULL",
        "007",
        "\0",
        "é📱",
        " ",
    ]
    texts = [None, *sorted(set(map("".join, itertools.product(fragments, repeat=3))))]
    rows = [
        (row_id, text, None, row_id % 2 == 0, Decimal("-0.50"))
        for row_id, text in enumerate(texts)
    ]
    write_dump(spark.createDataFrame(rows, NOTES.ddl), NOTES, str(tmp_path / "notes"))
    configure("spark.sql.files.maxPartitionBytes", "4096")
    assert sorted(read_dump(spark, NOTES, str(tmp_path / "notes")).collect()) == rows


def test_serializes_values_in_expected_text_format(spark, tmp_path):
    rows = [
        (1, "NULL", date(2025, 1, 5), True, Decimal(30)),
        (2, None, None, False, None),
    ]
    write_dump(
        spark.createDataFrame(rows, NOTES.ddl).coalesce(1),
        NOTES,
        str(tmp_path / "notes"),
    )
    contents = {file.read_text() for file in (tmp_path / "notes").glob("part-*")} - {
        HEADER
    }
    assert contents == {HEADER + '1,"NULL",2025-01-05,1,30.00\n2,NULL,NULL,0,NULL\n'}


@pytest.mark.parametrize(
    "content",
    [
        "",
        "note,id,day,is_open,amount\n",
        HEADER + '1,"a",NULL,1\n',
        HEADER + '1,"a",soon,1,2.00\n',
    ],
)
def test_rejects_dump_that_does_not_match_schema(spark, tmp_path, content):
    (tmp_path / "notes.csv").write_text(content)
    with pytest.raises(InvalidDumpError):
        read_dump(spark, NOTES, str(tmp_path))
