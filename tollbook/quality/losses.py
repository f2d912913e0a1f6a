"""Detect usage missing from the report because of malformed phone numbers, clock skew or late-arriving files."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    inline,
    lit,
    regexp_replace,
    struct,
    to_date,
    when,
)

from tollbook.functions.dates import week_end
from tollbook.functions.numbers import safe_divide
from tollbook.functions.phones import normalize_phone
from tollbook.rules import DEFAULT_THRESHOLD, PLAUSIBLE_DELAY_DAYS, TYPICAL_DELAY_DAYS
from tollbook.schemas import AMOUNT_SUM_TYPE, PHONE, REVENUE, WEEK
from tollbook.usage.qualification import meets_threshold
from tollbook.usage.totals import weekly_totals

# Malformed formats that length-based normalization can't fix. Each pattern captures the nine digits of the real number.
MALFORMED_PHONE_PATTERNS = {
    "dialling_prefix": r"^0027(\d{9})$",
    "zero_after_country_code": r"^270(\d{9})$",
    "read_as_float": r"^(?:27)?(\d{9})\.0$",
}

CANDIDATE_GRACE_DAYS = (1, 2, 3, 7, 14, 28)


def find_repairable_phones(events: DataFrame, dimension: DataFrame) -> DataFrame:
    """Find raw phone numbers that match a subscriber only after a known formatting error is corrected."""
    stripped = regexp_replace("msisdn", "[^0-9.]", "")
    repair_exprs = [
        when(
            stripped.rlike(pattern),
            struct(
                lit(error_type).alias("damage"),
                regexp_replace(stripped, pattern, "0$1").alias("suggested_phone"),
            ),
        )
        for error_type, pattern in MALFORMED_PHONE_PATTERNS.items()
    ]
    raw_phone_totals = events.groupBy("msisdn").agg(
        count("*").alias("event_count"), F.sum(REVENUE).alias("revenue")
    )
    candidates = raw_phone_totals.withColumn("repair", coalesce(*repair_exprs)).select(
        col("msisdn").alias("raw_phone"),
        normalize_phone("msisdn").alias(PHONE),
        "repair.*",
        "event_count",
        "revenue",
    )
    known_phones = dimension.select(PHONE)
    repairable = candidates.join(
        known_phones.toDF("suggested_phone"), "suggested_phone"
    ).join(known_phones, PHONE, "left_anti")
    return repairable.select(candidates.columns)


def find_clock_skewed_weeks(
    dated_labelled_events: DataFrame,
    dimension: DataFrame,
    threshold: Decimal = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Find subscriber weeks affected by switch clock skew, with their revenue before and after correction.

    An event dated 1970 or 2038 parses successfully, so its revenue is attributed to the wrong week. Such events
    are reassigned to their most likely date, estimated from the arrival time. ``effect`` indicates whether a
    week ``gained`` or ``lost`` qualification as a result.
    """
    is_plausible = datediff(to_date("received_at"), "event_date").between(
        *PLAUSIBLE_DELAY_DAYS
    )
    estimated_week = week_end(f"date_sub(to_date(received_at), {TYPICAL_DELAY_DAYS})")
    corrected_week = when(is_plausible, col(WEEK)).otherwise(estimated_week)
    week_pairs = dated_labelled_events.groupBy(
        PHONE, col(WEEK).alias("loaded"), corrected_week.alias("likely")
    ).agg(count("*").alias("events"), F.sum(REVENUE).alias("revenue"))
    exploded_weeks = week_pairs.join(dimension.select(PHONE), PHONE).withColumn(
        WEEK, explode(array_distinct(array("loaded", "likely")))
    )
    weeks = exploded_weeks.groupBy(PHONE, WEEK).agg(
        expr(f"sum(if(likely = {WEEK}, 0, events)) AS events_moved_out"),
        expr(f"sum(if(loaded = {WEEK}, 0, events)) AS events_moved_in"),
        expr(
            f"CAST(sum(if(loaded = {WEEK}, revenue, 0)) AS {AMOUNT_SUM_TYPE}) AS total_revenue"
        ),
        expr(
            f"CAST(sum(if(likely = {WEEK}, revenue, 0)) AS {AMOUNT_SUM_TYPE}) AS repaired_revenue"
        ),
    )
    qualifies_before = meets_threshold(threshold)
    qualifies_after = meets_threshold(threshold, "repaired_revenue")
    effect = (
        when(qualifies_before == qualifies_after, "same")
        .when(qualifies_before, "lost")
        .otherwise("gained")
    )
    return weeks.filter("events_moved_out + events_moved_in > 0").withColumn(
        "effect", effect
    )


def completeness_by_grace_period(
    dated_labelled_events: DataFrame,
    dimension: DataFrame,
    grace_days: Sequence[int] = CANDIDATE_GRACE_DAYS,
    threshold: Decimal = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Measure each weekly report's completeness for each grace period, in days after the week-ending Sunday.

    ``missed_qualifiers`` reach the threshold only with late-arriving events, and ``false_qualifiers`` fall below it
    after late-arriving refunds. All grace periods are evaluated in one pass over the events.
    """
    cutoff_aggregates = []
    for days in grace_days:
        is_on_time = f"to_date(received_at) <= date_add({WEEK}, {days})"
        cutoff_aggregates.append(expr(f"count_if({is_on_time}) AS events_{days}"))
        cutoff_aggregates.append(
            expr(f"sum(if({is_on_time}, {REVENUE}, 0)) AS revenue_{days}")
        )
    totals = weekly_totals(dated_labelled_events, *cutoff_aggregates).join(
        dimension.select(PHONE), PHONE
    )

    is_final_qualifier = meets_threshold(threshold)
    grace_period_metrics = [
        struct(
            lit(days).alias("grace_days"),
            safe_divide(f"sum(events_{days})", "sum(event_count)").alias(
                "received_share"
            ),
            count_if(is_final_qualifier).alias("final_qualifiers"),
            count_if(
                is_final_qualifier & ~meets_threshold(threshold, f"revenue_{days}")
            ).alias("missed_qualifiers"),
            count_if(
                ~is_final_qualifier & meets_threshold(threshold, f"revenue_{days}")
            ).alias("false_qualifiers"),
        )
        for days in grace_days
    ]
    return (
        totals.groupBy(WEEK)
        .agg(array(*grace_period_metrics).alias("trials"))
        .select(WEEK, inline("trials"))
    )
