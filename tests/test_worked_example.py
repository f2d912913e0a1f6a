"""Tests that compare query output with hand-calculated results for a small synthetic campaign.

Ana has phones 1 and 2, Bo has 3 and 5, and Cy has 0900000004. The weekly revenue is:

    week ending   Dec 1   Dec 8   Dec 22   Jan 26   clock fault
    phone 1       30.00   45.00    50.00   29.995
    phone 2        5.00                    10.00
    phone 3       90.00   20.00                        15.00
    phone 5               10.00

Bo's 90.00 is one charge of 45 that was sent twice. Ana's 45.00 includes a charge of 25 that arrived nine days late.
"""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.feeds import write_feeds
from tollbook.catalog import discover_queries
from tollbook.session import OUTPUT_FOLDER_SETTING

FIRST = date(2024, 11, 4)
LATER = date(2024, 12, 2)
FEEDS = {
    "subscribers_a": [(7, "Port", "1", "25 11 2024", "Ana", "", None, LATER)],
    "subscribers_b": [
        (1, "01 01 2020", "Ana", "Hill", "(1)", "01 12 1994", "Vek", FIRST),
        (2, "26 11 2024", "ana", "PORT", "2", "01 12 1994", "Vek", FIRST),
        (3, "02 12 2024", "Bo", "Port", "3", "02 12 1984", "Rath", FIRST),
        (4, None, "Bo ", "Hill", "5", "02 12 1984", "RATH", FIRST),
    ],
    "subscribers_c": [(1, "0900000004", "Cy", "Lund", None, None, FIRST)],
    "usage_types": [("1", "Call"), ("2", "SMS")],
    "usage_records": [
        (
            record_id,
            phone,
            time,
            type_id,
            amount,
            file_name,
            datetime.fromisoformat(received_at),
        )
        for record_id, (
            phone,
            time,
            type_id,
            amount,
            file_name,
            received_at,
        ) in enumerate(
            [
                ("1", "25/11/2024", "1", "10.00", "a", "2024-11-26"),
                ("1", "01/12/2024 23:59:59", "2", "20.00", "b", "2024-12-02"),
                ("2", "01/12/2024", "2", "5", "b", "2024-12-02"),
                ("3", "01/12/2024", "1", "45", "b", "2024-12-02"),
                ("3", "01/12/2024", "1", "45", "again", "2024-12-02"),
                ("1", "02/12/2024", "1", "20", "c", "2024-12-03"),
                ("3", "08/12/2024", "1", "20", "d", "2024-12-09"),
                ("3", "01/01/1970", "1", "15", "d", "2024-12-09"),
                ("1", "08/12/2024", "1", "25", "late", "2024-12-17"),
                ("1", "20/12/2024", "1", "50", "e", "2024-12-21"),
                ("1", "26/01/2025", "2", "29.995", "f", "2025-01-27"),
                ("2", "26/01/2025", "2", "10", "f", "2025-01-27"),
                ("0027900000004", "26/01/2025", "1", "33", "f", "2025-01-27"),
                ("5", "03/12/2024", "2", "10", "c", "2024-12-03"),
            ]
        )
    ],
}

# Maps each query to a SQL projection with an optional filter, and the expected rows (pipe-delimited, "-" for null).
EXPECTED = {
    "revenue_by_region_week": (
        "*",
        [
            "2024-12-01|Port|2|120|3|1|-",
            "2024-12-08|Port|1|45|2|0|-75",
            "2024-12-22|Port|1|50|1|0|-",
        ],
    ),
    "revenue_by_town": (
        "*",
        ["2024-12-01|port|1|2|120", "2024-12-08|port|1|1|45", "2024-12-22|port|1|1|50"],
    ),
    "revenue_pivot": (
        "region, w20241201, w20241208, w20241215, other_weeks, all_weeks",
        ["Port|120|45|-|-|215"],
    ),
    "executive_summary": (
        "* WHERE reporting_date IS NULL",
        ["region|-|Port|4|2|215|6|1", "total|-|-|4|2|215|6|1"],
    ),
    "top_subscribers": (
        "* WHERE day(reporting_date) = 1",
        ["2024-12-01|Port|1|3|Bo|Rath|90|0.75", "2024-12-01|Port|2|1|Ana||30|0.25"],
    ),
    "revenue_deciles": (
        "* WHERE day(reporting_date) = 1",
        ["2024-12-01|1|1|90|90|90|0.75", "2024-12-01|6|1|30|30|30|1"],
    ),
    "qualification_streaks": (
        "*",
        [
            "1|2024-12-01|2024-12-08|2|75|True",
            "1|2024-12-22|2024-12-22|1|50|False",
            "3|2024-12-01|2024-12-01|1|90|True",
        ],
    ),
    "qualification_transitions": (
        "*",
        [
            "2024-12-01|2|0|0|0",
            "2024-12-08|0|1|0|1",
            "2024-12-15|0|0|0|1",
            "2024-12-22|0|0|1|0",
            "2024-12-29|0|0|0|1",
        ],
    ),
    "threshold_sensitivity": (
        "threshold, active_subscribers, qualifiers, qualifying_revenue WHERE week_end_date = '2024-12-01'",
        [
            "10|3|2|120",
            "20|3|2|120",
            "30|3|2|120",
            "50|3|1|90",
            "100|3|0|0",
            "500|3|0|0",
        ],
    ),
    "qualification_rate": (
        "* EXCEPT (week_end_date) WHERE week_end_date = '2024-12-08'",
        ["Port|A|1|1|1|1|1", "Port|B|1|1|0|1|0", "Hill|B|1|1|0|1|0"],
    ),
    "activation_cohorts": (
        "*",
        [
            "2024-12-01|0|2|2|1|35|1",
            "2024-12-01|1|2|1|1|45|0.5",
            "2024-12-01|3|2|1|1|50|0.5",
            "2024-12-01|8|2|2|0|39.995|1",
            "2024-12-08|0|1|1|0|20|1",
        ],
    ),
    "time_to_first_reward": (
        "* WHERE weeks_since IN (0, 7, 8)",
        ["A|0|1|1|1", "B|0|2|0|0", "B|7|2|0|0", "B|8|1|0|0"],
    ),
    "near_miss_subscribers": (
        "*",
        ["1|2025-01-26|Ana||Port|29.995|0.005|3|2024-12-22"],
    ),
    "dormant_subscribers": ("*", ["3|Bo|Rath|Port|2024-12-08|56|1|90"]),
    "rolling_seven_day_qualifiers": (
        "*",
        [
            "1|2024-12-01|2|30|True",
            "1|2024-12-02|2|40|True",
            "1|2024-12-08|2|45|True",
            "1|2024-12-20|1|50|True",
            "3|2024-12-01|2|90|True",
        ],
    ),
    "pooled_person_qualifiers": ("*", ["3|2024-12-08|2|30|20|True"]),
    "subscriber_profile": (
        "* WHERE cell_phone_number IN ('1', '0900000004')",
        [
            "1|Port|6|4|2|6|154.995|2024-11-25 00:00:00|2025-01-26 00:00:00|1|3",
            "0900000004|-|0|0|0|0|0|-|-|-|0",
        ],
    ),
    "usage_mix_by_age": (
        "*",
        [
            "-|Call|5|2|120",
            "-|SMS|2|1|49.995",
            "30|SMS|2|1|15",
            "30|Call|2|1|90",
            "40|Call|1|1|20",
            "40|SMS|1|1|10",
        ],
    ),
    "trace_lineage": (
        "* WHERE fact_id IN (1, 4)",
        [
            "1|1|2024-12-01|1|A|7|True|1|25 11 2024|Port",
            "1|1|2024-12-01|2|B|1|False|(1)|01 01 2020|Hill",
            "4|3|2024-12-01|4|B|3|True|3|02 12 2024|Port",
        ],
    ),
    "trace_usage_files": (
        "* EXCEPT (reporting_date) WHERE reporting_date = '2024-12-01'",
        [
            "1|a|1|10|0|0|True",
            "1|b|1|20|1|1|True",
            "3|b|1|45|3|3|False",
            "3|again|1|45|4|4|False",
        ],
    ),
    "resent_usage": ("*", ["again|b|1|45|1|True"]),
    "fact_without_repeats": ("*", ["3|2024-12-01|1|90|45|True"]),
    "dimension_history": (
        "version_no, valid_from, valid_to, source_system_name, region WHERE cell_phone_number = '1'",
        ["1|2024-11-04|2024-12-02|B|Hill", "2|2024-12-02|-|A|Port"],
    ),
    "fact_region_as_of": (
        "reporting_date, region_then, region_now, region_changed WHERE cell_phone_number = '1'",
        [
            "2024-12-01|Hill|Port|True",
            "2024-12-08|Port|Port|False",
            "2024-12-22|Port|Port|False",
        ],
    ),
    "golden_record_fill": (
        "* WHERE filled_fields > 0",
        ["1|Ana|Vek|1994-12-01|2024-11-25|Port|A|2"],
    ),
    "unknown_phone_repairs": (
        "*",
        ["0027900000004|0027900000004|dialling_prefix|0900000004|1|33"],
    ),
    "clock_fault_repairs": (
        "*",
        ["3|1970-01-04|1|0|15|0|same", "3|2024-12-08|0|1|20|35|gained"],
    ),
    "week_completeness": (
        "* EXCEPT (week_end_date) WHERE week_end_date = '2024-12-08' AND grace_days IN (7, 14)",
        ["7|0.75|1|1|0", "14|1|1|0|0"],
    ),
    "check_foreign_key": (
        "*",
        ["usage_phone|0027900000004|1", "weekly_phone|0027900000004|1"],
    ),
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory) -> str:
    return write_feeds(tmp_path_factory.mktemp("example"), **FEEDS)


def as_text(value) -> str:
    return (
        f"{float(value):g}"
        if isinstance(value, Decimal | float)
        else "-" if value is None else str(value)
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, example_dir, name):
    selection, expected = EXPECTED[name]
    columns, _, condition = selection.partition(" WHERE ")
    result_df = discover_queries()[name](spark, example_dir)
    rows = spark.sql(
        f"SELECT {columns} FROM {{result}} WHERE {condition or 'true'}",
        result=result_df,
    ).collect()
    assert sorted("|".join(map(as_text, row)) for row in rows) == sorted(expected)


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        (
            "predict_qualification",
            {"model_quality": "model = 'qualification' AND metric = 'area_under_roc'"},
        ),
        (
            "predict_churn",
            {"model_quality": "model = 'churn' AND metric = 'brier_score'"},
        ),
        (
            "forecast_region_revenue",
            {"model_quality": "model = 'region_revenue' AND metric = 'baseline_error'"},
        ),
        (
            "learned_record_matching",
            {
                "model_quality": "model LIKE 'record%'",
                "reviews_of_missing_records": "true",
            },
        ),
        ("usage_segments", {"usage_segments": "segment = 3"}),
    ],
)
def test_models_write_output_tables(
    spark, awkward_dir, tmp_path, configure, name, tables
):
    configure(OUTPUT_FOLDER_SETTING, str(tmp_path))
    discover_queries()[name](spark, awkward_dir)
    for table, condition in tables.items():
        (folder,) = tmp_path.glob(f"warehouse-*/{table}")
        assert not spark.read.parquet(str(folder)).filter(condition).isEmpty()
