"""Tests for the scalar cleaning functions, using synthetic boundary values."""

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, expr

from tollbook.functions import dates, fields, numbers, phones, text

few_examples = settings(max_examples=10, deadline=None, database=None, derandomize=True)


@pytest.fixture(scope="module")
def apply(spark):
    """Return a helper that maps each input string to the result of an expression over column ``x``."""

    def evaluate(expression, values):
        df = spark.createDataFrame(pa.table({"x": pa.array(list(values), pa.string())}))
        return dict(df.select("x", expression).collect())

    return evaluate


def test_normalize_phone(apply):
    expected = {
        "27700000001": "0700000001",
        "700000001": "0700000001",
        "0700000001": "0700000001",
        "+27 70 000-0001": "0700000001",
        "44700000001": "0700000001",
        "0027700000001": "0027700000001",
        "700000001.0": "7000000010",
        "７００００００01": "01",
        "n/a": "",
        None: "",
    }
    assert apply(phones.normalize_phone("x"), expected) == expected


@few_examples
@given(st.lists(st.text("0123456789+ .", min_size=8, max_size=14), min_size=20))
def test_normalize_phone_is_idempotent(apply, raw_phones):
    normalized = apply(phones.normalize_phone("x"), raw_phones).values()
    assert apply(phones.normalize_phone("x"), normalized) == {
        phone: phone for phone in normalized
    }


def test_parse_date(apply):
    invalid = [
        "31 02 2024",
        "10 01 2024 x",
        " 10 01 2024",
        "10 01 2024\n",
        "10  01 2024",
        "1 1 24",
        "1 1 0000",
        "",
    ]
    expected = {
        "10 01 2024": date(2024, 1, 10),
        "1 2 2024": date(2024, 2, 1),
        "29 02 2004": date(2004, 2, 29),
        "10 10 1582": date(1582, 10, 10),
        **dict.fromkeys([*invalid, None]),
    }
    assert apply(dates.parse_date("x"), expected) == expected


def test_parse_timestamp(apply):
    invalid = [
        "12/27/2024 00:24",
        "05/11 2024",
        "05/11/2024 8:54",
        "05/11/2024 24:00",
        "05/11/2024 23:59:60",
        "05/11/2024  08:54",
        "2024-11-05T08:54",
        "2024-1-5",
        "29/02/2025",
        "0000-00-00 00:00:00",
        "05/11/2024\t",
    ]
    expected = {
        "05/11/2024 08:54:53": datetime(2024, 11, 5, 8, 54, 53),
        "5/1/2024 08:54": datetime(2024, 1, 5, 8, 54),
        "  05 11 2024  ": datetime(2024, 11, 5),
        "05 11 2024 ": datetime(2024, 11, 5),
        "2025-01-08": datetime(2025, 1, 8),
        "09/03/2025 02:30": datetime(2025, 3, 9, 2, 30),
        **dict.fromkeys([*invalid, "", None]),
    }
    assert apply(dates.parse_timestamp("x"), expected) == expected


def test_weeks_run_from_monday_to_sunday(apply):
    expected = {
        "2025-07-20 23:59:59": [date(2025, 7, 14), date(2025, 7, 20)],
        "2025-07-21 00:00:00": [date(2025, 7, 21), date(2025, 7, 27)],
        "2024-12-31 10:00:00": [date(2024, 12, 30), date(2025, 1, 5)],
    }
    assert (
        apply(array(dates.week_start("x"), dates.week_end("x")), expected) == expected
    )


def test_leap_day_birthday_is_march_first_in_non_leap_years(apply):
    expected = {
        "2005-02-28": 0,
        "2005-03-01": 1,
        "2008-02-29": 4,
        "2004-02-29": 0,
        "2004-02-28": None,
    }
    assert (
        apply(dates.age_in_years("DATE'2004-02-29'", "date(x)"), expected) == expected
    )


def test_parse_amount(apply):
    expected = {
        " -1.30 ": Decimal("-1.3"),
        ".5": Decimal("0.5"),
        "5.": Decimal(5),
        "+1.25E+01": Decimal("12.5"),
        "-0.00005": Decimal("-0.0001"),
        "99999999999999.9999": Decimal("99999999999999.9999"),
        "0e99": Decimal(0),
        "1e-999999999": Decimal(0),
        **dict.fromkeys(["99999999999999.99995", "1e999999999"]),
        **dict.fromkeys(["12,50", "R5", "NaN", "inf", "1d", "５", "5\t", ".", None]),
    }
    assert apply(numbers.parse_amount("x"), expected) == expected


@few_examples
@given(st.lists(st.decimals(-(10**13), 10**13, places=6), min_size=20))
def test_parse_amount_rounds_half_away_from_zero(apply, amounts):
    expected = {
        f"{amount:e}": amount.quantize(Decimal("0.0001"), ROUND_HALF_UP)
        for amount in amounts
    }
    assert apply(numbers.parse_amount("x"), expected) == expected


def test_parse_amount_with_decimal_comma(apply):
    expected = {
        "12,50": Decimal("12.5"),
        " -0,5 ": Decimal("-0.5"),
        "7.5": Decimal("7.5"),
    }
    expected |= dict.fromkeys(["1,249.00", ",5"])
    assert apply(numbers.parse_amount("x", decimal_comma=True), expected) == expected


def test_parse_whole_number(apply):
    expected = {
        **dict.fromkeys(
            ["3", "03", "3.0", " +3 ", "30e-1", "0.3E1", "0" * 40 + "3"], 3
        ),
        "-2147483648": -(2**31),
        "-0.0": 0,
        **dict.fromkeys(
            [
                "2147483648",
                "3.5",
                "0.1",
                "9.9",
                "3." + "0" * 50 + "1",
                "1e-99999",
                "NA",
                "",
                None,
            ]
        ),
    }
    assert apply(numbers.parse_whole_number("x"), expected) == expected


def test_normalize_text_preserves_accents_and_tabs(apply):
    expected = {" RÊve ": "rêve", "a\t": "a\t", "  ": None, None: None}
    assert apply(text.normalize_text("x"), expected) == expected


def test_contains_ignore_case_ignores_ascii_case_only(apply):
    expected = {
        "Bulk SMS": True,
        "premium sms": True,
        "ſms": False,
        "MMS": False,
        None: False,
    }
    assert apply(text.contains_ignore_case("x", "sms"), expected) == expected


def test_trigrams_use_unicode_code_points(apply):
    expected = {
        "a📱 b": ["a📱 ", "📱 b"],
        "📱📱📱📱": ["📱📱📱"],
        "a\nbc": ["\nbc", "a\nb"],
        "ab": [],
    }
    assert apply(text.trigrams("x"), expected) == expected


def test_sanitize_column_name(apply):
    expected = {
        " Cell Number ": "Cell_Number",
        "Revenue (R)": "Revenue_R",
        "A - B": "A__B",
        "Opérateur²": "Opérateur²",
    }
    assert apply(expr(fields.sanitize_column_name_sql("x")), expected) == expected


def test_detect_delimiter_ignores_quoted_text(apply):
    expected = {"a,b;c": ";", '"a;b",c': ",", '"a,b"': ";", "a|b": ";"}
    assert apply(fields.detect_delimiter("x", (";", ",")), expected) == expected


@pytest.mark.parametrize("delimiter", ";,|")
@few_examples
@given(
    st.lists(
        st.lists(st.text('a ;,|"\\📱', max_size=5), min_size=1, max_size=4), min_size=20
    )
)
def test_quoted_fields_round_trip_through_split_and_unquote(apply, delimiter, records):
    def quote(field):
        return (
            '"' + field.replace('"', '""') + '"'
            if delimiter in field or '"' in field
            else field
        )

    expected = {
        delimiter.join(map(quote, record)): list(map(quote, record))
        for record in records
    }
    assert apply(fields.split_fields("x", f"'{delimiter}'"), expected) == expected
    unquoted = {quote(field): field for record in records for field in record}
    assert apply(fields.unquote("x"), unquoted) == unquoted
