"""Date, timestamp and Monday-to-Sunday week expressions, all independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import date_sub, expr, lit

_YEAR_PATTERN = r"(?!0000)\d{4}"
_OPTIONAL_TIME_PATTERN = r"(?: (?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?)? *\z"
_PADDED_DAY_FIRST_PATTERN = rf"^\d\d([/ ])\d\d\1{_YEAR_PATTERN}{_OPTIONAL_TIME_PATTERN}"
_DAY_FIRST_PATTERN = rf"^ *\d\d?([/ ])\d\d?\1{_YEAR_PATTERN}{_OPTIONAL_TIME_PATTERN}"
_YEAR_FIRST_PATTERN = rf"^ *{_YEAR_PATTERN}-\d\d-\d\d{_OPTIONAL_TIME_PATTERN}"
_SPACED_DATE_PATTERN = rf"^\d\d? \d\d? {_YEAR_PATTERN}\z"


def _year_first_sql(column: str) -> str:
    return rf"regexp_replace({column}, r'^ *(\d+).(\d+).(\d+)', '$3-$2-$1')"


def parse_date(column: str) -> Column:
    """Parse a date like ``7 3 1989`` or ``07 03 1989``. Other formats and invalid dates return null."""
    return expr(
        f"if({column} RLIKE r'{_SPACED_DATE_PATTERN}', try_cast({_year_first_sql(column)} AS DATE), NULL)"
    )


def parse_timestamp_sql(column: str) -> str:
    """Return the SQL expression for :func:`parse_timestamp`."""
    # Fast path: most timestamps are zero-padded, and fixed-position substrings are cheaper than a second regex.
    padded_to_iso = (
        f"concat(substring({column}, 7, 4), '-', substring({column}, 4, 2), '-', "
        f"substring({column}, 1, 2), substring({column}, 11))"
    )
    return f"""try_cast(CASE
        WHEN {column} RLIKE r'{_PADDED_DAY_FIRST_PATTERN}' THEN {padded_to_iso}
        WHEN {column} RLIKE r'{_YEAR_FIRST_PATTERN}' THEN {column}
        WHEN {column} RLIKE r'{_DAY_FIRST_PATTERN}' THEN {_year_first_sql(column)}
    END AS TIMESTAMP_NTZ)"""


def parse_timestamp(column: str) -> Column:
    """Parse ``5/11/2024``, ``05 11 2024`` or ``2024-11-05``, with an optional 24-hour time.

    Leading and trailing spaces are ignored. Other formats and invalid dates or times return null. There is
    no month-first fallback, since that would silently assign events to the wrong week.
    """
    return expr(parse_timestamp_sql(column))


def week_end_sql(column: str) -> str:
    """Return the SQL expression for :func:`week_end`."""
    return f"next_day(date_sub(CAST({column} AS DATE), 1), 'SUN')"


def week_end(column: str) -> Column:
    """Return the Sunday on or after a date or timestamp, used as the week key."""
    return expr(week_end_sql(column))


def week_start(column: str) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return date_sub(week_end(column), 6)


def compact_date_sql(column: str) -> str:
    """Return the SQL expression for :func:`compact_date`."""
    return f"translate(CAST({column} AS STRING), '+-', '')"


def compact_date(column: str) -> Column:
    """Format a date as ``yyyyMMdd``, e.g. ``20250105``."""
    return expr(compact_date_sql(column))


def age_in_years(birth_date: str, as_of: str) -> Column:
    """Return the age on ``as_of``, or null before birth. 29 February birthdays fall on 1 March in non-leap years."""
    before_birthday = f"100 * month({as_of}) + day({as_of}) < 100 * month({birth_date}) + day({birth_date})"
    return expr(
        f"if({birth_date} <= {as_of}, year({as_of}) - year({birth_date}) - if({before_birthday}, 1, 0), NULL)"
    )


def timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Build a TIMESTAMP_NTZ literal. Plain ``F.lit`` would interpret the value in the system time zone."""
    return lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def epoch_minutes(column: str) -> Column:
    """Convert a date or timestamp to whole wall-clock minutes since the Unix epoch."""
    timestamp = f"CAST({column} AS TIMESTAMP_NTZ)"
    return expr(
        f"1440L * unix_date(CAST({column} AS DATE)) + 60 * hour({timestamp}) + minute({timestamp})"
    )
