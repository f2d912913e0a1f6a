"""Impute revenue for events whose amount could not be parsed.

The estimate is the median charge for the event's type, scaled by the phone's typical charge-to-median
ratio. Medians and clipped ratios make the estimate robust to outliers.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit, percentile_approx

from tollbook.functions.numbers import parse_comma_amount
from tollbook.operators.joins import join_lookup, join_salted
from tollbook.schemas import PHONE, REVENUE, TYPE_ID
from tollbook.session import materialize
from tollbook.usage.cleaning import clean_events


def estimate_defaulted_revenue(
    usage: DataFrame, prior_weight: int = 10, max_log_ratio: float = 2
) -> DataFrame:
    """Estimate revenue for each distinct record whose revenue was defaulted.

    ``comma_revenue`` is the true amount where parsing failed only because of a decimal comma. It is held out
    for evaluation. A phone's own charges carry the same weight as the type's median once it has ``prior_weight``
    of them. Each log charge-to-median ratio is clipped to ``[-max_log_ratio, max_log_ratio]``.
    """
    parsed = clean_events(
        usage.withColumn("comma_revenue", parse_comma_amount(REVENUE))
    ).select(
        "record_id",
        PHONE,
        TYPE_ID,
        "comma_revenue",
        expr(f"coalesce(string({TYPE_ID}), 'untyped') AS tariff"),
        expr(f"if(revenue_defaulted, NULL, double({REVENUE})) AS charge"),
    )
    events = materialize(parsed)
    valid_events = events.filter("charge IS NOT NULL")
    tariffs = materialize(_estimate_tariffs(valid_events))
    defaulted_events = events.filter("charge IS NULL").distinct()
    global_stats = tariffs.filter("tariff IS NULL").first()
    estimate = coalesce(
        expr("median * if(is_metered, coalesce(factor, 1), 1)"),
        lit(global_stats.median if global_stats else 0.0),
    )
    with_tariffs = join_lookup(defaulted_events, tariffs, ["tariff"], "left")
    factors = _estimate_phone_factors(
        valid_events, tariffs, prior_weight, max_log_ratio
    )
    with_factors = join_salted(
        with_tariffs, factors, [PHONE], spread_by=["record_id"], how="left"
    )
    return with_factors.select(
        "record_id",
        PHONE,
        TYPE_ID,
        estimate.alias("estimated_revenue"),
        "comma_revenue",
    )


def _estimate_tariffs(valid_events: DataFrame) -> DataFrame:
    """Compute the median charge per type. The rollup row with a null tariff holds the global median."""
    quartiles = valid_events.rollup("tariff").agg(
        percentile_approx("charge", [0.25, 0.5, 0.75]).alias("quartiles")
    )
    is_metered = "0 < quartiles[0] AND quartiles[0] < quartiles[2] AS is_metered"
    return quartiles.selectExpr("tariff", "quartiles[1] AS median", is_metered)


def _estimate_phone_factors(
    valid_events: DataFrame, tariffs: DataFrame, prior_weight: int, max_log_ratio: float
) -> DataFrame:
    """Estimate each phone's charge-to-median ratio from metered charges only, as fixed prices don't vary by phone."""
    log_ratio = (
        f"greatest(least(ln(charge / median), {max_log_ratio}), -{max_log_ratio})"
    )
    metered = join_lookup(
        valid_events.filter("charge > 0"), tariffs.filter("is_metered"), ["tariff"]
    )
    return metered.groupBy(PHONE).agg(
        expr(f"exp(sum({log_ratio}) / (count(*) + {prior_weight})) AS factor")
    )
