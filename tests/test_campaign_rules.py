"""Tests for the master record survivorship and weekly qualification rules, using synthetic data."""

from datetime import date
from decimal import Decimal

from pyspark.sql.functions import concat, lit, split

from tollbook.plans import loads
from tollbook.rules import STRICT_PRIORITIES, Rules
from tollbook.schemas import USAGE_FIELDS
from tollbook.subscribers.cleaning import clean_records
from tollbook.subscribers.history import detect_owner_changes
from tollbook.subscribers.mastering import select_masters

# Each case holds one phone's (source, activation year) records in arrival order and the expected master's index.
SURVIVORSHIP_CASES = {
    "priority beats recency": ([("A", 2023), ("B", 2025)], 0),
    "priority beats a date": ([("A", None), ("B", 2025)], 0),
    "recency among equals": ([("B", 2023), ("C", 2025)], 1),
    "no date comes last": ([("B", None), ("C", 2023)], 1),
    "source order": ([("C", 2024), ("B", 2024)], 1),
    "row order": ([("B", 2024), ("B", 2024)], 0),
}

SUNDAY = "05/01/2025 23:59:59"
MONDAY = "06/01/2025 00:00"
EVENTS = [
    ("1", "1", "10.00", SUNDAY),
    ("1", "2", "20.00", "30/12/2024"),
    ("2", "1", "29.995", SUNDAY),
    ("3", "1", "20.00", SUNDAY),
    ("3", "1", "20.00", MONDAY),
    ("4", "1", "40.00", SUNDAY),
    ("4", "1", "-15.00", SUNDAY),
    ("5", "99", "35.005", SUNDAY),
    ("5", "1", "12,50", SUNDAY),
    ("6", "1", "50.00", "never"),
    ("7", "3", "15.00", SUNDAY),
    ("8", "1", "99999999.995", SUNDAY),
    ("404", "1", "50.00", SUNDAY),
]


def records(spark, rows):
    columns = "cell_phone_number, source_system_name, sim_activation_date, first_name, last_name, date_of_birth"
    schema = (
        ", ".join(f"{name} STRING" for name in columns.split(", "))
        + ", uniqueid BIGINT"
    )
    raw_rows = [
        (phone, source, year and f"1 1 {year}", *names, None)
        for phone, source, year, *names in rows
    ]
    return spark.createDataFrame(
        [(*row, uniqueid) for uniqueid, row in enumerate(raw_rows)], schema
    )


def get_surviving_records(spark, **priorities):
    rows = [
        (str(phone), source, year, case_name, str(position))
        for phone, (case_name, (entries, _master_index)) in enumerate(
            SURVIVORSHIP_CASES.items()
        )
        for position, (source, year) in enumerate(entries)
    ]
    masters_df = select_masters(clean_records(records(spark, rows), **priorities))
    return {row.first_name: int(row.last_name) for row in masters_df.collect()}


def load_fact(spark, warehouse, rules):
    usage_df = spark.createDataFrame(EVENTS, list(USAGE_FIELDS))
    lookup_df = spark.createDataFrame(
        [(1, "Call"), (2, "SMS callback"), (3, "Data"), (3, "SMS")],
        "usage_event_type_id INT, usage_type STRING",
    )
    dimension_df = spark.range(10).selectExpr(
        "string(id) AS cell_phone_number", "'Port' AS region"
    )
    fact_df = loads.prepare_fact(usage_df, lookup_df, dimension_df, rules).store(
        warehouse
    )
    return sorted(fact_df.drop("reporting_date", "region").collect())


def test_selects_master_by_priority_then_recency_then_arrival_order(spark):
    assert get_surviving_records(spark) == {
        case_name: master_index
        for case_name, (_entries, master_index) in SURVIVORSHIP_CASES.items()
    }


def test_strict_priorities_prefer_source_b_over_newer_source_c(spark):
    changed = (
        get_surviving_records(spark, priorities=STRICT_PRIORITIES).items()
        - get_surviving_records(spark).items()
    )
    assert changed == {("recency among equals", 0), ("no date comes last", 0)}


def test_distinguishes_recycled_numbers_from_typos_and_swapped_names(spark):
    rows = [
        ("1", "A", 2020, "Anna", "Vekstad"),
        ("1", "B", 2024, "Boris", "Lundqvist"),
        ("2", "B", 2020, "Anna", "Vekstad"),
        ("2", "B", 2021, "Ana", "Vekstad"),
        ("2", "B", 2022, "Vekstad", "Ana"),
        ("2", "B", 2023, None, "Rath"),
        ("2", "C", 2024, "Boris", "Lundqvist"),
        ("", "B", 2020, "Anna", "Vekstad"),
        ("", "B", 2024, "Boris", "Lundqvist"),
    ]
    assert sorted(
        detect_owner_changes(clean_records(records(spark, rows))).collect()
    ) == [
        (
            "1",
            date(2024, 1, 1),
            "boris lundqvist",
            date(2020, 1, 1),
            "anna vekstad",
            True,
        ),
        (
            "2",
            date(2024, 1, 1),
            "boris lundqvist",
            date(2022, 1, 1),
            "vekstad ana",
            False,
        ),
    ]


def test_master_is_outdated_when_it_matches_a_previous_owner(spark):
    anna = ("Anna", "Vekstad")
    boris = ("Boris", "Lundqvist")
    cleo = ("Cleo", "Rath")
    histories = {
        "1": [("A", None, anna), ("B", 2020, anna), ("B", 2024, boris)],
        "2": [("A", 2020, anna), ("B", 2022, boris), ("B", 2024, anna)],
        "3": [("B", 2020, anna), ("B", 2022, boris), ("B", 2024, cleo)],
        "4": [("A", None, boris), ("B", 2020, anna), ("B", 2024, boris)],
    }
    rows = [
        (phone, source, year, *names)
        for phone, history in histories.items()
        for source, year, names in history
    ]
    changes_df = detect_owner_changes(clean_records(records(spark, rows)))
    assert sorted(
        changes_df.select(
            "cell_phone_number", "new_owner", "master_is_outdated"
        ).collect()
    ) == [
        ("1", "boris lundqvist", True),
        ("2", "anna vekstad", False),
        ("2", "boris lundqvist", True),
        ("3", "boris lundqvist", False),
        ("3", "cleo rath", False),
        ("4", "boris lundqvist", False),
    ]


def test_short_or_shared_names_match_only_with_same_birth_date(spark):
    # Each case holds two owners with their birth years, and whether they are different people.
    cases = [
        ("Tom Vekstad 1950", "Kim Lundqvist 2001", True),
        ("Tom Vekstad 1950", "Kim Vekstad 2001", True),
        ("Anna Vekstad ?", "Anna Lundqvist ?", True),
        ("Anna Vekstad 1900", "Anna Lundqvist 1900", True),
        ("Anna Vekstad 1980", "Boris Lundqvist 1980", True),
        ("Anna Vekstad 1980", "Anna Lundqvist 1980", False),
        ("Anna Vekstad 1980", "Ana Vesktad 1908", False),
        ("Anna Vekstad ?", "NA Vekstad ?", False),
    ]
    rows = [
        (str(phone), "B", year, *owner.split(" ", 1))
        for phone, case in enumerate(cases)
        for year, owner in enumerate(case[:2], start=2020)
    ]
    surname, birth_year = (split("last_name", " ")[part] for part in (0, 1))
    raw_df = records(spark, rows).withColumns(
        {"last_name": surname, "date_of_birth": concat(lit("1 1 "), birth_year)}
    )
    recycled_phones = {
        int(row.cell_phone_number)
        for row in detect_owner_changes(clean_records(raw_df)).collect()
    }
    assert [phone in recycled_phones for phone in range(len(cases))] == [
        case[2] for case in cases
    ]


def test_fact_load_keeps_qualifying_weeks_and_records_metrics_and_rejects(
    spark, warehouse
):
    assert load_fact(spark, warehouse, Rules()) == [
        (1, "1", Decimal("30.00"), 2, 1),
        (2, "5", Decimal("35.01"), 1, 0),
        (3, "7", Decimal("30.00"), 0, 1),
    ]
    assert dict(warehouse.read(loads.METRICS).drop("stage").collect()) == {
        "usage_rows": 13,
        "undated_events": 1,
        "defaulted_revenues": 1,
        "labelled_rows": 14,
        "phone_weeks": 9,
        "weeks_at_threshold": 5,
        "unknown_phone_weeks": 1,
        "fact_rows": 3,
    }
    assert warehouse.read(loads.BAD_LOOKUP_IDS).collect() == [
        ("3", "repeated_key", 2, "fact")
    ]
    assert [
        row.cell_phone_number for row in warehouse.read(loads.OVERSIZED_WEEKS).collect()
    ] == ["8"]


def test_threshold_and_decimal_comma_are_configurable(spark, warehouse):
    rules = Rules(threshold=Decimal("47.505"), decimal_comma=True)
    assert load_fact(spark, warehouse, rules) == [(1, "5", Decimal("47.51"), 1, 0)]
