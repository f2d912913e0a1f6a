"""Delimited file exports for end users and spreadsheets."""

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

# Escape quotes by doubling them, as spreadsheets expect, and preserve leading and trailing whitespace.
# Empty strings are written as "" and nulls as empty fields.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_delimited(
    df: DataFrame,
    folder: str,
    name: str,
    delimiter: str = ",",
    upper_case_headers: bool = False,
) -> str | None:
    """Write ``df`` to a new folder ``<folder>/<name>-<UTC time>`` and return its path.

    Each task writes one file with a header; reading the files in name order preserves row order. Previous
    exports are always retained. If ``df`` is empty, write nothing and return None.
    """
    if df.isEmpty():
        log.warning("Export %s was skipped: it has no rows", name)
        return None
    if upper_case_headers:
        df = df.toDF(*[column.upper() for column in df.columns])
    path = f"{folder}/{name}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
    df.write.options(sep=delimiter, **_CSV_OPTIONS).csv(path)
    log.info("Exported %s", path)
    return path


def read_delimited(spark: SparkSession, path: str, delimiter: str = ",") -> DataFrame:
    """Read an export, or any files sharing a layout, as strings. Empty fields become ``''``; ``NA`` is preserved."""
    return (
        spark.read.options(sep=delimiter, multiLine=True, **_CSV_OPTIONS)
        .csv(path)
        .fillna("")
    )
