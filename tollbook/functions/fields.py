"""Expressions for parsing fields and header names from delimited lines.

Spark's CSV reader applies one delimiter and one column order to every file in a scan and provides no line
numbers. These expressions take the delimiter from a column, so one scan can read files with different layouts.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, when

_QUOTED_FIELD_PATTERN = '"[^"]*+(?:""[^"]*+)*+"'


def detect_delimiter(header: str, candidates: Sequence[str]) -> Column:
    """Return the first candidate found outside double quotes in the header, defaulting to ``candidates[0]``."""
    unquoted = expr(f"""regexp_replace({header}, '"[^"]*"', '')""")
    matches = [
        when(unquoted.contains(candidate), candidate) for candidate in candidates
    ]
    return coalesce(*matches, lit(candidates[0]))


def split_fields(line: str, delimiter: str) -> Column:
    """Split a line into fields, keeping quotes. Quoted fields may contain the delimiter; stray quotes are literal."""
    escaped_delimiter = rf"concat('\\', {delimiter})"
    field_pattern = rf"replace(r';({_QUOTED_FIELD_PATTERN}(?=;|\z)|[^;]*)', ';', {escaped_delimiter})"
    quote_aware_split = (
        f"regexp_extract_all(concat({delimiter}, {line}), {field_pattern}, 1)"
    )
    return expr(
        f"""if(contains({line}, '"'), {quote_aware_split}, split({line}, {escaped_delimiter}))"""
    )


def unquote_sql(field: str) -> str:
    """Return the SQL expression for :func:`unquote`."""
    unquoted = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return rf"""if(startswith({field}, '"') AND {field} RLIKE r'^{_QUOTED_FIELD_PATTERN}\z', {unquoted}, {field})"""


def unquote(field: str) -> Column:
    """Strip a field's enclosing double quotes and unescape the doubled quotes inside."""
    return expr(unquote_sql(field))


def sanitize_column_name_sql(name: str) -> str:
    """Return SQL that converts a header name to a safe column name, preserving case.

    ``Revenue (R)`` becomes ``Revenue_R``. Double underscores are collapsed only once, so ``A - B`` becomes ``A__B``.
    """
    return rf"btrim(replace(regexp_replace({name}, r'[^\p{{L}}\p{{N}}]', '_'), '__', '_'), '_')"
