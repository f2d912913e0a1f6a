"""Tests for configurable source systems, using synthetic files."""

import pytest

from tests.deliveries import FIRST_DELIVERY, write_delivery
from tollbook.plans.loads import METRICS
from tollbook.plans.refresh import refresh_from_sources
from tollbook.sources.registry import DEFAULT_SOURCES, FileSource, build_file_kind


def test_source_uses_its_own_headers_delimiter_and_priority(warehouse, tmp_path):
    # This source maps Name to last_name and ignores City. The other sources ignore its Town header.
    headers = {
        "cell_phone_number": ["Mobile"],
        "last_name": ["Name"],
        "region": ["Town"],
    }
    files = {
        "subscribers/prepaid.csv": 'City,Mobile,Name,Town\nNo,900000002,"Vek, jr",Dale\n',
        "subscribers/subscribers_a.csv": "Town;Cell;Name;City\nNo;27900000001;Ana;Port\n",
        "lookup/types.csv": "No,Label\n1,Call\n",
    }
    sources = [*DEFAULT_SOURCES, FileSource("D", "prepaid", 1, headers)]
    report_df = refresh_from_sources(
        warehouse,
        sources,
        write_delivery(tmp_path, FIRST_DELIVERY | files),
        str(tmp_path / "out"),
    )
    first_two = (
        report_df.orderBy("report_row")
        .select("first_name", "last_name", "region", "total_call_count")
        .take(2)
    )
    assert first_two == [("Ana", None, "Port", 1), (None, "Vek, jr", "Dale", 1)]
    counts = dict(
        warehouse.read(METRICS).filter("stage = 'audit'").drop("stage").collect()
    )
    assert counts == {
        "rows_a": 1,
        "rows_b": 3,
        "rows_c": 0,
        "rows_d": 1,
        "audit_rows": 5,
    }


@pytest.mark.parametrize(
    "headers",
    [
        {"region": ["Town"]},
        {"cell_phone_number": "Mobile"},
        {"cell_phone_number": ["Mobile No"]},
    ],
)
def test_rejects_invalid_header_mapping(headers):
    with pytest.raises(ValueError):
        FileSource("D", "prepaid", headers=headers)


@pytest.mark.parametrize(
    "clash", [FileSource("A", "prepaid"), FileSource("D", "subscribers_a")]
)
def test_rejects_duplicate_source_name_or_prefix(clash):
    with pytest.raises(ValueError):
        build_file_kind([*DEFAULT_SOURCES, clash], (";",))
