"""Suppression list that prevents later loads from reintroducing erased phone numbers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, regexp_extract_all

from tollbook.functions.phones import normalize_phone
from tollbook.operators.joins import join_lookup
from tollbook.rules import SOURCE_SYSTEMS
from tollbook.schemas import FACT_PHONE, PHONE, Table
from tollbook.sources.warehouse import Warehouse

ERASED_PHONES = Table("erased_phones", "erased_phone STRING")

_STAGED_PHONE_COLUMNS = [
    raw
    for source in SOURCE_SYSTEMS
    for raw, canonical in source.columns.items()
    if canonical == PHONE
]
_PHONE_COLUMNS = (PHONE, FACT_PHONE, "msisdn", *_STAGED_PHONE_COLUMNS)
_PHONE_PATTERN = r"[0-9][0-9 ().-]*"


def resolve_phone_column(columns: Sequence[str]) -> Column:
    """Find the phone column in a raw or cleaned table's ``columns`` and return it normalized."""
    return normalize_phone(next(name for name in _PHONE_COLUMNS if name in columns))


def suppress_phones(warehouse: Warehouse, requests: DataFrame) -> None:
    """Add each request's ``cell_phone_number`` to the suppression list, ignoring values without digits."""
    requested_df = requests.select(normalize_phone(PHONE).alias("erased_phone")).filter(
        "erased_phone != ''"
    )
    suppressed_df = warehouse.read(ERASED_PHONES)
    if not requested_df.subtract(suppressed_df).isEmpty():
        warehouse.reload(ERASED_PHONES, suppressed_df.union(requested_df).distinct())


def flag_erased(warehouse: Warehouse, df: DataFrame, phone: Column) -> DataFrame:
    """Add an ``is_erased`` flag that is true when the normalized ``phone`` is on the suppression list."""
    suppressed_df = warehouse.read(ERASED_PHONES).withColumn("is_erased", lit(True))
    flagged_df = join_lookup(
        df.withColumn("erased_phone", phone), suppressed_df, ["erased_phone"], "left"
    )
    return flagged_df.select(
        *df.columns, col("is_erased").isNotNull().alias("is_erased")
    )


def flag_erased_lines(
    warehouse: Warehouse, lines: DataFrame, key_columns: list[str]
) -> DataFrame:
    """Add ``is_erased`` to rejected lines. Their layout is unreliable, so every phone-like substring is checked."""
    phone_candidate = explode(
        regexp_extract_all("line_text", lit(_PHONE_PATTERN), 0)
    ).alias("spelling")
    flagged_df = flag_erased(
        warehouse,
        lines.select(*key_columns, phone_candidate),
        normalize_phone("spelling"),
    )
    erased_df = flagged_df.filter("is_erased").drop("spelling").distinct()
    return lines.join(erased_df, key_columns, "left").fillna({"is_erased": False})


def drop_erased_rows(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Drop rows whose phone number is on the suppression list. The join is skipped if the list is empty."""
    if not warehouse.has_rows(ERASED_PHONES):
        return df
    return (
        flag_erased(warehouse, df, resolve_phone_column(df.columns))
        .filter("NOT is_erased")
        .drop("is_erased")
    )


def drop_erased_lines(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Like :func:`drop_erased_rows`, but for the rejected lines of a single delivery."""
    if not warehouse.has_rows(ERASED_PHONES):
        return lines
    return (
        flag_erased_lines(warehouse, lines, ["file_name", "line_no"])
        .filter("NOT is_erased")
        .drop("is_erased")
    )
