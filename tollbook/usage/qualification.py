"""Campaign qualification: a known subscriber qualifies in each week whose revenue meets the threshold.

The exact sum is compared before it is rounded to cents, so 29.995 does not qualify.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from tollbook.operators.ranking import number_rows
from tollbook.rules import DEFAULT_THRESHOLD
from tollbook.schemas import FACT_PHONE, FACT_REVENUE_TYPE, PHONE, WEEK


def meets_threshold(threshold: Decimal, revenue_expr: str = "total_revenue") -> Column:
    """Return whether the unrounded revenue is at least the threshold."""
    return expr(revenue_expr) >= lit(threshold)


def stored_revenue() -> Column:
    """Round ``total_revenue`` half up to cents, returning null if it overflows the fact table's revenue type."""
    return expr(f"try_cast(total_revenue AS {FACT_REVENUE_TYPE})")


def is_qualifying_week(threshold: Decimal = DEFAULT_THRESHOLD) -> Column:
    """Return whether a known subscriber's weekly total qualifies for the fact table."""
    return meets_threshold(threshold) & stored_revenue().isNotNull()


def fact_columns() -> list[Column | str]:
    """Return the columns that project a weekly total and its subscriber's region onto the fact table schema."""
    return [
        col(PHONE).alias(FACT_PHONE),
        col(WEEK).alias("reporting_date"),
        stored_revenue().alias("total_revenue"),
        "total_call_count",
        "total_sms_count",
        "region",
    ]


def qualifying_weeks(
    totals: DataFrame, dimension: DataFrame, threshold: Decimal = DEFAULT_THRESHOLD
) -> DataFrame:
    """Build fact table rows, without the surrogate key, from the weekly totals of dated events."""
    return (
        totals.filter(is_qualifying_week(threshold))
        .join(dimension, PHONE)
        .select(fact_columns())
    )


def with_fact_id(facts: DataFrame) -> DataFrame:
    """Add a sequential ``fact_id`` starting at 1, ordered by phone, then week."""
    return number_rows(facts, [FACT_PHONE, "reporting_date"], "fact_id")


def classify_weeks(
    totals: DataFrame, dimension: DataFrame, threshold: Decimal = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add ``region`` and ``outcome`` (``reported`` or the first exclusion reason) to every weekly total."""
    regions = dimension.select(PHONE, "region", lit(True).alias("is_known"))
    outcome = (
        when(col(WEEK).isNull(), "undated")
        .when(~meets_threshold(threshold), "below_threshold")
        .when(col("is_known").isNull(), "unknown_phone")
        .when(stored_revenue().isNull(), "too_large")
        .otherwise("reported")
    )
    return (
        totals.join(regions, PHONE, "left")
        .withColumn("outcome", outcome)
        .drop("is_known")
    )
