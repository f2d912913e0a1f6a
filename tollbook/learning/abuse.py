"""Anomaly scores for qualifying weeks, so that suspicious ones can be reviewed before rewards are issued.

No labels are available, so each signal is scored by its surprisal: the negative base-10 logarithm of the
fraction of qualifying weeks with an equal or higher value. A surprisal of 3 means one week in a thousand,
regardless of the signal's scale, and the score is robust to individual extreme amounts.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    greatest,
    lit,
    log10,
    max_by,
    struct,
    unix_date,
    when,
)

from tollbook.operators.joins import join_lookup
from tollbook.rules import DEFAULT_THRESHOLD
from tollbook.schemas import PHONE, REVENUE, WEEK
from tollbook.session import materialize
from tollbook.usage.qualification import is_qualifying_week, stored_revenue
from tollbook.usage.totals import weekly_totals

# Each signal is discretized to an integer strength; higher is more suspicious.
_MACHINE_SIGNALS = {
    "event_volume": "8 * log2(event_count)",
    "sms_volume": "8 * log2(1 + total_sms_count)",
    "round_the_clock": "active_hours",
    "night_traffic": "8 * log2(1 + night_events)",
}
_GAMING_SIGNALS = {
    "barely_over_threshold": "100 * coalesce(try_divide(threshold, total_revenue), 1)",
    "sunday_top_up": "if(total_revenue - sunday_revenue < threshold, 20 * try_divide(sunday_charges, charges), 0)",
    "refunded_next_week": "if(total_revenue + next_refunds < threshold, 8 * log2(1 - next_refunds), 0)",
}


def compute_abuse_scores(
    dated_labelled_events: DataFrame,
    dimension: DataFrame,
    threshold: Decimal = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute each qualifying week's ``machine_score`` and ``gaming_score``, their maximum, and the top signal."""
    signals = {**_MACHINE_SIGNALS, **_GAMING_SIGNALS}
    id_columns = [PHONE, "reporting_date", "total_revenue", "event_count"]
    weekly_signals = _build_qualifying_week_features(
        dated_labelled_events, dimension, threshold
    ).select(
        PHONE,
        col(WEEK).alias("reporting_date"),
        stored_revenue().alias("total_revenue"),
        "event_count",
        *[
            expr(f"int(coalesce({sql}, 0)) AS {signal}")
            for signal, sql in signals.items()
        ],
    )
    strengths = materialize(weekly_signals).unpivot(
        id_columns, list(signals), "signal", "strength"
    )
    scored = join_lookup(
        strengths, materialize(_compute_surprisal(strengths)), ["signal", "strength"]
    )

    is_machine = col("signal").isin(*_MACHINE_SIGNALS)
    machine_score, gaming_score = (
        F.round(F.sum(when(mask, col("surprise"))), 4)
        for mask in (is_machine, ~is_machine)
    )
    return scored.groupBy(id_columns).agg(
        machine_score.alias("machine_score"),
        gaming_score.alias("gaming_score"),
        greatest(machine_score, gaming_score).alias("abuse_score"),
        max_by("signal", struct("surprise", "signal")).alias("main_signal"),
    )


def _build_qualifying_week_features(
    events: DataFrame, dimension: DataFrame, threshold: Decimal
) -> DataFrame:
    weekly_usage = weekly_totals(
        events,
        expr("bit_count(bit_or(shiftleft(1, hour(event_time)))) AS active_hours"),
        expr("count_if(hour(event_time) < 5) AS night_events"),
        expr(f"sum(greatest({REVENUE}, 0)) AS charges"),
        expr(f"sum(if(event_date = {WEEK}, {REVENUE}, 0)) AS sunday_revenue"),
    )
    next_week_window = (
        Window.partitionBy(PHONE).orderBy(unix_date(WEEK)).rangeBetween(7, 7)
    )
    features = {
        "next_refunds": F.sum(expr("total_revenue - charges")).over(next_week_window),
        "sunday_charges": expr("greatest(sunday_revenue, 0)"),
        "threshold": lit(threshold),
    }
    return (
        weekly_usage.join(dimension.select(PHONE), PHONE)
        .withColumns(features)
        .filter(is_qualifying_week(threshold))
    )


def _compute_surprisal(strengths: DataFrame) -> DataFrame:
    """Compute surprisal per signal and strength. There are few distinct integer strengths, so the windows are small."""
    signal_window = Window.partitionBy("signal")
    tail_count = F.sum("count").over(signal_window.orderBy(desc("strength")))
    surprisal = log10(F.sum("count").over(signal_window) / tail_count)
    return (
        strengths.groupBy("signal", "strength")
        .count()
        .select("signal", "strength", surprisal.alias("surprise"))
    )
