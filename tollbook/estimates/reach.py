"""Approximate distinct phone counts using HyperLogLog sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    sequence,
    when,
    xxhash64,
)

from tollbook.operators.levels import summary_level
from tollbook.schemas import PHONE, WEEK, Table

DAILY_SKETCHES = Table(
    "daily_phone_sketches", "event_date DATE, event_count BIGINT, phones BINARY"
)

# 2**14 registers take at most 16 KB and give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def _phone_sketch() -> Column:
    # Hash first: sketches ignore empty strings, but a blank phone number must count as a distinct value.
    return hll_sketch_agg(xxhash64(PHONE), _HLL_LG_CONFIG_K).alias("phones")


def _estimate_distinct_phones(sketches: Column) -> Column:
    """Estimate distinct phones across a group of sketches, independent of insertion order and duplicates."""
    merged = hll_union_agg(sketches)
    # A single sketch's estimate depends on insertion order. A self-union forces an estimate from the registers only.
    return hll_sketch_estimate(hll_union(merged, merged))


def active_subscribers(dated_events: DataFrame, dimension: DataFrame) -> DataFrame:
    """Count events and estimate distinct known phones by week, by region, by both and overall.

    Sketches are built only at the week-region grain and merged for the other three levels.
    """
    phone_weeks = dated_events.groupBy(PHONE, WEEK).count().join(dimension, PHONE)
    sketches = phone_weeks.groupBy(WEEK, "region").agg(
        F.sum("count").alias("events"), _phone_sketch()
    )
    cube = sketches.cube(WEEK, "region").agg(
        summary_level(),
        F.sum("events").alias("event_count"),
        _estimate_distinct_phones(col("phones")).alias("active_subscribers"),
    )
    return cube.select(
        "summary_level", WEEK, "region", "event_count", "active_subscribers"
    )


def build_daily_sketches(dated_events: DataFrame) -> DataFrame:
    """Return the event count and a HyperLogLog sketch of phones for each day."""
    return dated_events.groupBy("event_date").agg(
        count("*").alias("event_count"), _phone_sketch()
    )


def estimate_rolling_reach(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct phones in rolling windows ending on each day with events, using only the daily sketches."""
    exploded = sketches.withColumn(
        "age", explode(sequence(lit(0), lit(max(window_days) - 1)))
    )
    estimates = [
        _estimate_distinct_phones(when(col("age") < days, col("phones"))).alias(
            f"phones_{days}d"
        )
        for days in window_days
    ]
    by_window_end = exploded.groupBy(date_add("event_date", "age").alias("event_date"))
    daily_event_count = expr("sum(event_count) FILTER (WHERE age = 0) AS event_count")
    return by_window_end.agg(daily_event_count, *estimates).filter(
        "event_count IS NOT NULL"
    )
