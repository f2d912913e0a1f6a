"""String normalization and matching for names and labels."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def normalize_text(column: str) -> Column:
    """Trim and lowercase text for comparison, preserving accents. Blank strings become null."""
    return expr(f"if(trim({column}) = '', NULL, lower(trim({column})))")


def is_present(column: str) -> Column:
    """Check that a value of any type is not null, empty or only spaces."""
    return expr(f"coalesce(trim(CAST({column} AS STRING)) != '', false)")


def contains_ignore_case_sql(column: str, substring: str) -> str:
    """Return the SQL expression for :func:`contains_ignore_case`."""
    return rf"coalesce({column} RLIKE r'(?i)\Q{substring}\E', false)"


def contains_ignore_case(column: str, substring: str) -> Column:
    """Check whether the text contains ``substring``, ignoring ASCII case. Null input returns false."""
    return expr(contains_ignore_case_sql(column, substring))


def trigrams(column: str) -> Column:
    """Return the sorted, distinct trigrams (three consecutive code points) of the whole string."""
    return expr(
        f"sort_array(array_distinct(regexp_extract_all({column}, '(?s)(?=(...)).', 1)))"
    )
