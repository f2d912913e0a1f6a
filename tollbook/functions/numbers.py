"""Numeric parsing. Uses exact decimals so that floating-point error cannot affect qualification."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tollbook.schemas import AMOUNT_TYPE

_MANTISSA_PATTERN = r"(?:\d++\.?\d*+|\.\d++)"
# Rounding a decimal with an exponent in the millions takes seconds, so exclude those values before the cast.
_NUMBER_PATTERN = rf"^ *[+-]?{_MANTISSA_PATTERN}(?:[eE][+-]?0*\d{{1,4}})? *\z"
_ZERO_OR_UNDERFLOW_PATTERN = rf"^ *[+-]?(?:(?:0++\.?0*+|\.0++)[eE][+-]?\d+|{_MANTISSA_PATTERN}[eE]-0*[1-9]\d{{4,}}) *\z"
_DECIMAL_COMMA_PATTERN = r"^ *[+-]?\d+,\d+ *\z"


def _decimal_sql(column: str, decimal_type: str) -> str:
    return f"""coalesce(
        if({column} RLIKE r'{_NUMBER_PATTERN}', try_cast({column} AS {decimal_type}), NULL),
        if({column} RLIKE r'{_ZERO_OR_UNDERFLOW_PATTERN}', CAST(0 AS {decimal_type}), NULL))"""


def _comma_amount_sql(column: str) -> str:
    return f"if({column} RLIKE r'{_DECIMAL_COMMA_PATTERN}', try_cast(replace({column}, ',', '.') AS {AMOUNT_TYPE}), NULL)"


def parse_amount_sql(column: str, decimal_comma: bool = False) -> str:
    """Return the SQL expression for :func:`parse_amount`."""
    amount_sql = _decimal_sql(column, AMOUNT_TYPE)
    return (
        f"coalesce({amount_sql}, {_comma_amount_sql(column)})"
        if decimal_comma
        else amount_sql
    )


def parse_amount(column: str, decimal_comma: bool = False) -> Column:
    """Parse ``-1.30``, ``.5`` or ``1.25E+01`` to four decimal places, rounding half away from zero.

    Returns null for currency symbols, ``NaN``, ``inf`` and amounts with more than fourteen integer digits.
    ``12,50`` also returns null unless ``decimal_comma`` is set.
    """
    return expr(parse_amount_sql(column, decimal_comma))


def parse_comma_amount(column: str) -> Column:
    """Parse only amounts with a decimal comma, such as ``12,50``. ``1,249.00`` returns null."""
    return expr(_comma_amount_sql(column))


def parse_whole_number_sql(column: str) -> str:
    """Return the SQL expression for :func:`parse_whole_number`."""
    rounded = _decimal_sql(column, "DECIMAL(10,0)")
    # A number is an integer if and only if rounding leaves its significant digits unchanged.
    significant_digits = f"btrim(regexp_replace({column}, '[eE].*|[^0-9]', ''), '0')"
    return rf"""CASE
        WHEN {column} RLIKE r'^\d{{1,9}}\z' THEN CAST({column} AS INT)
        WHEN {significant_digits} = btrim(CAST({rounded} AS STRING), '-0') THEN try_cast({rounded} AS INT)
    END"""


def parse_whole_number(column: str) -> Column:
    """Parse ``3``, ``03`` or ``3.0`` as an INT. Fractional, out-of-range and non-numeric values return null."""
    return expr(parse_whole_number_sql(column))


def safe_divide(numerator: str, denominator: str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return expr(
        f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"
    )
