"""Approximate distributions of revenue and events across phones, using one sketch per week."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
)

from tollbook.operators.joins import join_lookup
from tollbook.schemas import PHONE, WEEK
from tollbook.session import materialize

PERCENTILES = (10, 25, 50, 75, 90, 99)

# The relative rank error of percentile_approx is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def estimate_revenue_percentiles(
    subscriber_weeks: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of subscriber revenue per week. Each result is a value present in the input.

    The sketch uses floating point, so a second pass recovers the exact decimal value for each estimate.
    """
    weekly_revenue = materialize(subscriber_weeks.select(WEEK, "total_revenue"))
    revenue_as_double = col("total_revenue").cast("double")
    percentiles_expr = percentile_approx(
        revenue_as_double,
        [percentile / 100 for percentile in percentiles],
        _PERCENTILE_ACCURACY,
    )
    estimates = materialize(
        weekly_revenue.groupBy(WEEK).agg(percentiles_expr.alias("estimates"))
    )
    percentile_structs = [
        struct(
            lit(percentile).alias("percentile"),
            count("*").alias("subscriber_count"),
            F.min(
                when(revenue_as_double == col("estimates")[index], col("total_revenue"))
            ).alias("revenue"),
        )
        for index, percentile in enumerate(percentiles)
    ]
    weekly_percentiles = (
        join_lookup(weekly_revenue, estimates, [WEEK])
        .groupBy(WEEK)
        .agg(array(*percentile_structs).alias("found"))
    )
    return weekly_percentiles.select(WEEK, inline("found"))


def find_heavy_hitters(dated_events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find phones with at least ``min_share`` of a week's events. Any false positive has at least half that share.

    Only one frequent-items sketch per task and week is shuffled. It tracks enough phones to bound the
    error in each share to ``min_share / 4``, and the cutoff is midway between ``min_share / 2`` and ``min_share``.
    """
    top_k = round(2 / min_share)
    weekly_top_phones = dated_events.groupBy(WEEK).agg(
        count("*").alias("week_events"),
        expr(f"approx_top_k({PHONE}, {top_k}, {10 * top_k}) AS busiest"),
    )
    candidates = weekly_top_phones.selectExpr(
        WEEK, "week_events", f"inline(busiest) AS ({PHONE}, estimated_events)"
    )
    heavy_hitters = candidates.filter(
        col("estimated_events") >= 0.75 * min_share * col("week_events")
    )
    return heavy_hitters.select(WEEK, PHONE, "week_events", "estimated_events")
