"""Forecast next week's qualifying revenue per region.

The forecast is an exponentially weighted mean of a region's earlier weeks. The decay factor and the cap on
revenue per subscriber-week are tuned by expanding-window backtesting on the weeks before the target.
All regions share these hyperparameters, since one region has too few weeks to fit its own.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, desc, explode, expr, lit, map_keys

from tollbook.schemas import FACT_REVENUE_DIGITS, FACT_REVENUE_SUM_TYPE
from tollbook.session import materialize

_BASELINE_WEEKS = 4


def forecast_revenue_by_region(
    fact: DataFrame,
    target_sunday: date,
    first_sunday: date | None = None,
    decays: Sequence[float] = (1.0, 0.9, 0.8, 0.6, 0.4),
    revenue_caps: Sequence[int] = (500, 1000, 2000, 10**FACT_REVENUE_DIGITS),
) -> DataFrame:
    """Return the forecast, four-week mean baseline and actual revenue for each region with history.

    The history covers every earlier week with a qualifying subscriber. ``first_sunday`` marks the true start of the
    data, excluding earlier weeks caused by bad timestamps. A grid search over ``decays`` (a week's weight relative to
    the next) and ``revenue_caps`` (maximum revenue per subscriber-week) picks the pair with the lowest backtest error.
    """
    history = materialize(_build_revenue_history(fact, target_sunday, revenue_caps))
    # Safe to collect: there is at most one row per calendar week.
    lags = [
        lag
        for (lag,) in history.select(explode(map_keys("weeks"))).distinct().collect()
    ]
    lags = [
        lag
        for lag in lags
        if first_sunday is None or 7 * lag <= (target_sunday - first_sunday).days
    ]
    # Walk forward from the oldest week: forecast each week with the running weighted mean, then update the mean.
    backtest = expr("""aggregate(
            ages,
            struct(0D AS revenue, 0D AS weight, 0D AS error),
            (sums, age) -> struct(
                decay * sums.revenue + coalesce(weeks[age].damped, 0) AS revenue,
                decay * sums.weight + 1 AS weight,
                sums.error + coalesce(abs(try_divide(sums.revenue, sums.weight) - coalesce(weeks[age].revenue, 0)), 0)
                    AS error))""")
    trials = (
        history.withColumn("ages", lit(sorted(lags, reverse=True)).cast("array<int>"))
        .withColumn("decay", explode(lit(list(decays))))
        .withColumn("run", backtest)
    )
    errors = trials.groupBy("decay", "ceiling").agg(
        F.round(F.sum("run.error"), 2).alias("error")
    )
    decay, cap, _ = errors.orderBy("error", desc("decay"), "ceiling").first() or (
        decays[0],
        revenue_caps[0],
        0,
    )
    return trials.filter((col("decay") == decay) & (col("ceiling") == cap)).selectExpr(
        "region",
        "coalesce(try_divide(run.revenue, run.weight), 0) AS forecast_revenue",
        "baseline_revenue",
        "actual_revenue",
    )


def evaluate_forecasts(forecasts: DataFrame) -> dict[str, float | None]:
    """Return the absolute errors of the forecast and the baseline, summed over regions."""
    errors = [
        f"sum(abs({name}_revenue - actual_revenue)) AS {name}_error"
        for name in ("forecast", "baseline")
    ]
    return forecasts.selectExpr(*errors).first().asDict()


def _build_revenue_history(
    fact: DataFrame, target_sunday: date, revenue_caps: Sequence[int]
) -> DataFrame:
    """Build one row per region and revenue cap, with a ``weeks`` map of past revenue keyed by lag in weeks."""
    weekly_revenue = (
        fact.withColumn(
            "age", (datediff(lit(target_sunday), "reporting_date") / 7).cast("int")
        )
        .withColumn("ceiling", explode(lit(list(revenue_caps))))
        .groupBy("region", "ceiling", "age")
        .agg(
            expr("sum(total_revenue) AS revenue"),
            expr("double(sum(least(total_revenue, ceiling))) AS damped"),
        )
    )
    history_filter = "FILTER (WHERE age > 0)"
    baseline = f"double(sum(if(age BETWEEN 1 AND {_BASELINE_WEEKS}, revenue, 0))) / {_BASELINE_WEEKS}"
    region_history = weekly_revenue.groupBy("region", "ceiling").agg(
        expr(
            f"map_from_entries(collect_list(struct(age, struct(revenue, damped))) {history_filter}) AS weeks"
        ),
        expr(f"{baseline} AS baseline_revenue"),
        expr(
            f"CAST(sum(if(age = 0, revenue, 0)) AS {FACT_REVENUE_SUM_TYPE}) AS actual_revenue"
        ),
        expr("max(age) > 0 AS has_past"),
    )
    return region_history.filter("has_past")
