"""Estimate the incremental revenue caused by the campaign's reward.

Comparing qualifying subscribers with everyone else would only show that big spenders spend more. However, weeks
with revenue just above and just below the threshold differ in little except the reward. The jump in subsequent
spending at the threshold (a regression discontinuity) therefore estimates the reward's effect on subscribers
near the threshold.

The outcome is the next week's revenue minus the previous week's. Differencing removes the persistent spending
habits of subscribers whose totals bunch at round prices, such as one bundle that costs exactly the threshold.
"""

from datetime import date
from decimal import Decimal
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    grouping,
    least,
    lit,
    unix_date,
    when,
)

from tollbook.rules import DEFAULT_THRESHOLD
from tollbook.schemas import PHONE, WEEK

_Z_95 = 1.96
_SIDE_CONDITIONS = {"above": "margin >= 0", "below": "margin < 0"}
# Terms summed for the least-squares regression of revenue change on the margin over the threshold.
_REGRESSION_TERMS = {
    "n": "1",
    "x": "margin",
    "xx": "margin * margin",
    "y": "change",
    "xy": "margin * change",
}


def estimate_reward_uplift(
    subscriber_weeks: DataFrame,
    first_sunday: date,
    last_sunday: date,
    threshold: Decimal = DEFAULT_THRESHOLD,
    bandwidth: Decimal = Decimal(15),
    revenue_cap_multiplier: int = 10,
    min_weeks_per_side: int = 10,
) -> DataFrame:
    """Estimate revenue uplift in the week after a reward, overall and by region, with a 95% confidence interval.

    Uses weeks with revenue within ``bandwidth`` of the threshold whose previous and next weeks are in the observed
    period. A group with fewer than ``min_weeks_per_side`` such weeks on either side gets a null estimate. Weekly
    revenue is capped at ``revenue_cap_multiplier`` times the threshold, so a single rating error isn't mistaken for an
    effect. A phone's observations overlap and are correlated, so the standard error is clustered by phone.
    """
    clipped = least(
        greatest("total_revenue", lit(0)), lit(revenue_cap_multiplier * threshold)
    )
    window = Window.partitionBy(PHONE).orderBy(unix_date(WEEK))
    next_revenue, prev_revenue = (
        coalesce(F.max(clipped).over(window.rangeBetween(days, days)), lit(0))
        for days in (7, -7)
    )
    near_threshold = subscriber_weeks.withColumns(
        {
            "change": (next_revenue - prev_revenue).cast("double"),
            "margin": (col("total_revenue") - threshold).cast("double"),
        }
    ).filter(
        (col(WEEK) > first_sunday)
        & (col(WEEK) < last_sunday)
        & (F.abs("margin") <= bandwidth)
    )

    terms = {
        f"{side}_{name}": f"if({_SIDE_CONDITIONS[side]}, {_REGRESSION_TERMS[name]}, 0D)"
        for side in _SIDE_CONDITIONS
        for name in _REGRESSION_TERMS
    }
    term_pairs = list(combinations_with_replacement(terms, 2))
    phone_sums = near_threshold.groupBy(PHONE, "region").agg(
        *[expr(f"sum({term}) AS {name}") for name, term in terms.items()]
    )
    group_sums = phone_sums.rollup("region").agg(
        when(grouping("region") == 1, "total")
        .otherwise("region")
        .alias("summary_level"),
        count("*").alias("phones"),
        *[F.sum(name).alias(name) for name in terms],
        *[expr(f"sum({a} * {b}) AS {a}_{b}") for a, b in term_pairs],
    )
    fits = _fit_line(
        _fit_line(group_sums, "above", 1, min_weeks_per_side),
        "below",
        -1,
        min_weeks_per_side,
    )
    # A phone's influence on the estimate is a weighted sum of its terms, so squaring it needs only their products.
    variance_sql = " + ".join(
        f"{1 if a == b else 2} * {a}_weight * {b}_weight * {a}_{b}"
        for a, b in term_pairs
    )
    uplift = col("uplift_per_reward")
    std_error = col("standard_error")
    return fits.selectExpr(
        "summary_level",
        "region",
        "bigint(above_n) AS rewarded_weeks",
        "bigint(below_n) AS unrewarded_weeks",
        "above_level - below_level AS uplift_per_reward",
        f"sqrt(abs({variance_sql}) * try_divide(phones, phones - 1)) AS standard_error",
    ).withColumns(
        {
            "uplift_low": uplift - _Z_95 * std_error,
            "uplift_high": uplift + _Z_95 * std_error,
        }
    )


def _fit_line(group_sums: DataFrame, side: str, sign: int, min_weeks: int) -> DataFrame:
    """Fit one side's line, adding its intercept at the threshold (``level``) and each term's influence ``weight``."""
    n, x, xx, y, xy = (col(f"{side}_{name}") for name in _REGRESSION_TERMS)
    determinant = when(
        (n >= min_weeks) & (n * xx - x * x > 1e-9 * n * xx), n * xx - x * x
    )
    numerators = {
        "level": xx * y - x * xy,
        "slope": n * xy - x * y,
        "y_weight": sign * xx,
        "xy_weight": -sign * x,
    }
    intercept, slope, y_weight, xy_weight = (
        col(f"{side}_{name}") for name in numerators
    )
    return group_sums.withColumns(
        {f"{side}_{name}": value / determinant for name, value in numerators.items()}
    ).withColumns(
        {
            f"{side}_n_weight": -y_weight * intercept,
            f"{side}_x_weight": -y_weight * slope - xy_weight * intercept,
            f"{side}_xx_weight": -xy_weight * slope,
        }
    )
