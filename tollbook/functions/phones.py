"""Phone number normalization."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def normalize_phone_sql(column: str) -> str:
    """Return the SQL expression for :func:`normalize_phone`."""
    digits = f"regexp_replace(coalesce(CAST({column} AS STRING), ''), '[^0-9]+', '')"
    return f"if(length({digits}) IN (9, 11), concat('0', substring({digits}, -9)), {digits})"


def normalize_phone(column: str) -> Column:
    """Normalize a phone number to ``0`` followed by nine digits.

    Keeps only ASCII digits. Nine-digit numbers get a leading zero; in eleven-digit numbers it replaces the two-digit
    country code. Other lengths are unchanged. The result is never null: input without digits returns ``''``.
    """
    return expr(normalize_phone_sql(column))
