"""Usage aggregation per phone and week, the only large shuffle needed to build the campaign tables.

Map-side partial aggregation limits skew: a gateway with a third of all events shuffles only one row per week
and task. All downstream joins use these totals rather than the events.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tollbook.functions.dates import week_end
from tollbook.rules import PLAUSIBLE_DELAY_DAYS
from tollbook.schemas import AMOUNT_SUM_TYPE, PHONE, REVENUE, TYPE_ID, WEEK
from tollbook.usage.cleaning import label_events

WEEKLY_TOTAL_SCHEMA = (
    f"cell_phone_number STRING, week_end_date DATE, event_count BIGINT, total_revenue {AMOUNT_SUM_TYPE}, "
    "total_call_count BIGINT, total_sms_count BIGINT"
)


def usage_measures() -> list[Column]:
    """Return aggregate expressions for the count, unrounded revenue, calls and SMS of labelled events."""
    return [
        expr("count(*) AS event_count"),
        expr(f"sum({REVENUE}) AS total_revenue"),
        expr("count_if(is_call) AS total_call_count"),
        expr("count_if(is_sms) AS total_sms_count"),
    ]


def weekly_totals(labelled_events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the usage measures and any ``extra_aggs`` per phone and week.

    Undated events, unless filtered out upstream, form one row per phone with a null week.
    """
    return labelled_events.groupBy(PHONE, WEEK).agg(*usage_measures(), *extra_aggs)


def get_observed_week_range(
    dated_events: DataFrame, on_time_days: int = 7
) -> tuple[date | None, date | None]:
    """Return the Sundays ending the first and last complete weeks of usage, or ``(None, None)`` if there is no usage.

    Clock errors and late-arriving events would widen the range, so it is derived from events received within
    ``on_time_days``. If there are none, as in a backfill, it falls back to events within ``PLAUSIBLE_DELAY_DAYS``.
    """
    delay, (min_delay, max_delay) = (
        "datediff(date(received_at), event_date)",
        PLAUSIBLE_DELAY_DAYS,
    )
    date_exprs = [
        f"if({delay} BETWEEN {min_delay} AND {limit}, event_date, NULL)"
        for limit in (on_time_days, max_delay)
    ]
    first_day, last_day = (
        f"coalesce({agg}({date_exprs[0]}), {agg}({date_exprs[1]}))"
        for agg in ("min", "max")
    )
    return tuple(
        dated_events.select(
            week_end(f"{first_day} + 6"), week_end(f"{last_day} - 6")
        ).first()
    )


def extra_label_flag() -> Column:
    """Return the ``is_extra_label`` column for ``label_events``, which flags rows added by duplicate lookup ids."""
    return expr(
        f"row_number() OVER (PARTITION BY {TYPE_ID} ORDER BY usage_type) > 1 AS is_extra_label"
    )


def compute_totals_with_audit_counts(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compute weekly totals with counts of their ``input_rows`` and of the ``defaulted_rows`` among them.

    These counts let a load report dropped or defaulted rows without a second pass over the events.
    """
    return weekly_totals(
        label_events(events, lookup, extra_label_flag()),
        expr("count_if(is_extra_label IS NOT TRUE) AS input_rows"),
        expr(
            "count_if(is_extra_label IS NOT TRUE AND revenue_defaulted) AS defaulted_rows"
        ),
    )
