"""Propensity models for next-week qualification and for churn.

Both models use point-in-time snapshots: a subscriber's features as of a Sunday, built only from the weeks up to it.
Features include weekly lags for recent weeks and averages over the full history.
Training uses only earlier snapshots whose labels were already known on the scoring date,
which prevents data leakage from later events.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    map_from_entries,
    sort_array,
    struct,
)

from tollbook.learning.classifier import fit_logistic_regression
from tollbook.rules import DEFAULT_THRESHOLD
from tollbook.schemas import PHONE, REVENUE, WEEK
from tollbook.session import materialize
from tollbook.usage.qualification import meets_threshold

_RECENT_WEEKS = 5
_RECENT_DAYS = 7 * _RECENT_WEEKS


@dataclass(frozen=True)
class TrainingConfig:
    """Training window and feature caps for a propensity model.

    The training set covers every subscriber on each of the last ``snapshots`` Sundays with known labels, so it is at
    most ``snapshots`` times the size of the dimension; each row's features still cover its full history. Weekly
    revenue is capped at ``revenue_ceiling`` and SIM tenure at ``tenure_ceiling_days``, so that rating errors and
    placeholder dates can't dominate the fit.
    """

    snapshots: int
    revenue_ceiling: int = 1000
    tenure_ceiling_days: int = 730


def qualification_probabilities(
    dated_labelled_events: DataFrame,
    dimension: DataFrame,
    target_sunday: date,
    threshold: Decimal = DEFAULT_THRESHOLD,
    config: TrainingConfig = TrainingConfig(snapshots=7),
) -> DataFrame:
    """Return each subscriber's ``probability`` of qualifying in the target week, and the ``qualified`` label."""
    as_of = target_sunday - timedelta(weeks=1)
    feature_cols = list(_build_feature_expressions(config))
    snapshots = _build_snapshots(dated_labelled_events, dimension, as_of, 1, config)
    labelled = snapshots.select(
        PHONE,
        "as_of",
        *feature_cols,
        meets_threshold(threshold, "later_revenue").alias("qualified"),
    )
    return _fit_and_score(
        labelled, feature_cols, as_of, "qualified", "probability"
    ).select(PHONE, "probability", "qualified")


def churn_risks(
    dated_events: DataFrame,
    dimension: DataFrame,
    as_of: date,
    weeks: int = 3,
    config: TrainingConfig = TrainingConfig(snapshots=3),
) -> DataFrame:
    """Score subscribers active in the ``weeks`` up to ``as_of`` by their risk of no usage in the next ``weeks``."""
    recent_events = expr(_sum_over_weeks_sql("events", range(weeks))).alias(
        "recent_events"
    )
    feature_cols = list(_build_feature_expressions(config))
    snapshots = _build_snapshots(dated_events, dimension, as_of, weeks, config)
    labelled = snapshots.select(
        PHONE,
        "as_of",
        *feature_cols,
        recent_events,
        expr("later_events = 0 AS churned"),
    )
    scored = _fit_and_score(
        labelled.filter("recent_events > 0"),
        feature_cols,
        as_of,
        "churned",
        "churn_risk",
    )
    return scored.select(PHONE, "recent_events", "churn_risk", "churned")


def _build_feature_expressions(config: TrainingConfig) -> dict[str, str]:
    """Map feature names to SQL expressions. ``lag`` counts weeks back from the snapshot's week, which is lag 0."""

    def clipped_log(revenue: str) -> str:
        return f"log1p(least(greatest({revenue}, 0), {config.revenue_ceiling}))"

    def active_week_mean(week_sql: str) -> str:
        return f"aggregate(active_weeks, 0D, (total, week) -> total + {week_sql}) / greatest(size(active_weeks), 1)"

    return {
        **{f"log_events_{lag}": f"log1p(events_{lag})" for lag in range(_RECENT_WEEKS)},
        **{
            f"log_revenue_{lag}": clipped_log(f"revenue_{lag}")
            for lag in range(_RECENT_WEEKS)
        },
        "log_events": "log1p(past_events)",
        "log_mean_revenue": clipped_log(f"past_revenue / {_RECENT_WEEKS}"),
        "log_silence": "log1p(silent_days)",
        "log_missed_events": f"log1p(silent_days * past_events / ({_RECENT_DAYS + 1} - silent_days))",
        "never_active": "double(size(active_weeks) = 0)",
        "usual_log_events": active_week_mean("log1p(week.events)"),
        "usual_log_revenue": active_week_mean(clipped_log("week.revenue")),
        "log_tenure": f"log1p(least(greatest(tenure_days, 0), {config.tenure_ceiling_days}))",
        "tenure_unknown": "double(tenure_days IS NULL)",
        "just_activated": "double(coalesce(tenure_days BETWEEN -6 AND 6, false))",
        "not_yet_activated": "double(coalesce(tenure_days < -6, false))",
    }


def _fit_and_score(
    snapshots: DataFrame,
    feature_cols: list[str],
    as_of: date,
    label_col: str,
    output_col: str,
) -> DataFrame:
    snapshots = materialize(snapshots)
    probability = fit_logistic_regression(
        snapshots.filter(col("as_of") < as_of), feature_cols, label_col
    )
    return snapshots.filter(col("as_of") == as_of).withColumn(output_col, probability)


def _build_snapshots(
    dated_events: DataFrame,
    dimension: DataFrame,
    as_of: date,
    horizon_weeks: int,
    config: TrainingConfig,
) -> DataFrame:
    """Build subscriber snapshots for ``as_of`` and each training Sunday, with features and subsequent usage."""
    if as_of.isoweekday() != 7:
        raise ValueError(f"{as_of} is not a Sunday")
    snapshot_dates = [
        as_of,
        *(
            as_of - timedelta(weeks=horizon_weeks + offset)
            for offset in range(config.snapshots)
        ),
    ]
    subscribers = dimension.join(_build_weekly_usage_maps(dated_events), PHONE, "left")

    past_lags = range(_RECENT_WEEKS)
    future_lags = range(-horizon_weeks, 0)
    last_active_date = f"coalesce({', '.join(_weekly_measure_sql('last_day', lag) for lag in past_lags)})"
    usage_exprs = {
        **{f"events_{lag}": _sum_over_weeks_sql("events", [lag]) for lag in past_lags},
        **{
            f"revenue_{lag}": _sum_over_weeks_sql("revenue", [lag]) for lag in past_lags
        },
        "active_weeks": "coalesce(filter(map_values(weeks), week -> week.last_day <= as_of), array())",
        "past_events": _sum_over_weeks_sql("events", past_lags),
        "past_revenue": _sum_over_weeks_sql("revenue", past_lags),
        "later_events": _sum_over_weeks_sql("events", future_lags),
        "later_revenue": _sum_over_weeks_sql("exact_revenue", future_lags),
        "silent_days": f"coalesce(datediff(as_of, {last_active_date}), {_RECENT_DAYS})",
        "tenure_days": "datediff(as_of, sim_activation_date)",
    }
    return (
        subscribers.withColumn("as_of", explode(lit(snapshot_dates)))
        .withColumns({name: expr(sql) for name, sql in usage_exprs.items()})
        .withColumns(
            {
                name: expr(sql)
                for name, sql in _build_feature_expressions(config).items()
            }
        )
    )


def _build_weekly_usage_maps(dated_events: DataFrame) -> DataFrame:
    """Build one row per phone with a sorted ``weeks`` map, so that snapshots can be derived without a shuffle."""
    usage = struct(
        count("*").alias("events"),
        F.sum(REVENUE).alias("exact_revenue"),
        F.sum(REVENUE).cast("double").alias("revenue"),
        F.max("event_date").alias("last_day"),
    )
    weekly_usage = dated_events.groupBy(PHONE, WEEK).agg(usage.alias("usage"))
    sorted_entries = sort_array(collect_list(struct(WEEK, "usage")))
    return weekly_usage.groupBy(PHONE).agg(
        map_from_entries(sorted_entries).alias("weeks")
    )


def _weekly_measure_sql(measure: str, lag: int) -> str:
    return f"weeks[date_sub(as_of, {7 * lag})].{measure}"


def _sum_over_weeks_sql(measure: str, lags: Iterable[int]) -> str:
    return " + ".join(
        f"coalesce({_weekly_measure_sql(measure, lag)}, 0)" for lag in lags
    )
