"""Find each usage type's normal range of charges by iterative sigma clipping.

Events are scanned once to build a histogram by type and amount. Each pass aggregates it into at most 300,000
buckets per type, regardless of event count, and trims whole buckets while the bounds fall between them.
Another pass over the histogram is needed only when a bound falls inside a bucket.

Amounts are integers in units of 0.0001 and all arithmetic is exact, so a charge exactly on a bound is always kept.
"""

import math
from bisect import bisect_left, bisect_right

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr

from tollbook.operators.columns import union_by_name
from tollbook.operators.joins import join_lookup
from tollbook.schemas import AMOUNT_TYPE, AMOUNT_SUM_TYPE, REVENUE, TYPE_ID
from tollbook.session import materialize

_UNITS_PER_AMOUNT = 10_000
# A bucket groups amounts with the same sign, digit count and leading digits.
_BUCKET_DIGITS = 4
# Amounts have up to 18 digits, so their squares are summed in parts in this base to avoid decimal overflow.
_BASE = 10**9


def compute_normal_ranges(events: DataFrame, num_stddevs: int = 4) -> DataFrame:
    """Compute each type's range by iteratively dropping charges beyond ``num_stddevs`` sigmas from the mean."""
    amount_counts = events.groupBy(TYPE_ID, REVENUE).agg(
        expr(f"count_if({TYPE_ID} IS NOT NULL AND NOT revenue_defaulted) AS times")
    )
    histogram = materialize(
        amount_counts.filter("times > 0").selectExpr(
            TYPE_ID, f"bigint({REVENUE} * {_UNITS_PER_AMOUNT}) AS units", "times"
        )
    )
    histogram = histogram.withColumn("cell", _leading_digits())

    in_range = "units BETWEEN lowest AND highest"
    passes = [_trim_outliers(histogram, num_stddevs)]
    while not (unconverged := passes[-1].filter("NOT is_settled")).isEmpty():
        passes.append(
            _trim_outliers(
                join_lookup(histogram, unconverged, [TYPE_ID]).filter(in_range),
                num_stddevs,
            )
        )

    ranges = (
        union_by_name(passes)
        .groupBy(TYPE_ID)
        .agg(
            expr("int(sum(rounds)) AS rounds"),
            F.max("lowest").alias("lowest"),
            F.min("highest").alias("highest"),
        )
    )
    flagged = join_lookup(histogram, ranges, [TYPE_ID]).withColumn(
        "is_kept", expr(in_range)
    )
    return flagged.groupBy(TYPE_ID, "rounds").agg(
        expr("sum(if(is_kept, times, 0)) AS kept_events"),
        expr("sum(if(is_kept, 0, times)) AS outlier_events"),
        _units_to_amount(F.min("lowest"), AMOUNT_TYPE).alias("lowest_kept"),
        _units_to_amount(F.max("highest"), AMOUNT_TYPE).alias("highest_kept"),
        _units_to_amount(_weighted_sum("if(is_kept, units, 0)"), AMOUNT_SUM_TYPE).alias(
            "kept_revenue"
        ),
        _units_to_amount(_weighted_sum("if(is_kept, 0, units)"), AMOUNT_SUM_TYPE).alias(
            "outlier_revenue"
        ),
    )


def _trim_outliers(histogram: DataFrame, num_stddevs: int) -> DataFrame:
    """Run one clipping pass, returning each type's iteration count, remaining range and convergence flag."""

    # Uses integers too large for Spark's decimals. Nested so that executors don't need this package installed.
    def trim_buckets(table: pa.Table) -> pa.Table:
        buckets = table.sort_by("lowest").to_pydict()
        totals = [int(total) for total in buckets["total"]]
        squares = [
            sum(int(part) * _BASE**power for power, part in enumerate(parts))
            for parts in buckets["square_parts"]
        ]
        lower = buckets["lowest"][0]
        upper = buckets["highest"][-1]
        iterations, converged = 0, False
        while not converged:
            start, end = bisect_left(buckets["highest"], lower), bisect_right(
                buckets["lowest"], upper
            )
            min_units = buckets["lowest"][start]
            max_units = buckets["highest"][end - 1]
            splits_bucket = min_units < lower or upper < max_units
            if splits_bucket:
                break
            count, total, sum_squares = (
                sum(values[start:end])
                for values in (buckets["events"], totals, squares)
            )
            # Maximum allowed distance from the mean, multiplied by the event count.
            margin = math.isqrt(num_stddevs**2 * (count * sum_squares - total**2))
            lower = max(min_units, -((margin - total) // count))
            upper = min(max_units, (total + margin) // count)
            converged = (lower, upper) == (min_units, max_units)
            iterations += not converged
        result = {
            "rounds": iterations,
            "lowest": lower,
            "highest": upper,
            "is_settled": converged,
        }
        return pa.Table.from_pylist([result]).append_column(TYPE_ID, table[TYPE_ID][:1])

    schema = f"rounds BIGINT, lowest BIGINT, highest BIGINT, is_settled BOOLEAN, {TYPE_ID} INT"
    return materialize(
        _aggregate_buckets(histogram)
        .groupBy(TYPE_ID)
        .applyInArrow(trim_buckets, schema)
    )


def _leading_digits() -> Column:
    digits = "string(abs(units))"
    return expr(
        f"concat(if(units < 0, '-', ''), rpad(left({digits}, {_BUCKET_DIGITS}), length({digits}), '0'))"
    )


def _aggregate_buckets(histogram: DataFrame) -> DataFrame:
    """Compute the range, count, sum and sum of squares of the amounts in each bucket."""
    low = f"(units % {_BASE})"
    high = f"(units DIV {_BASE})"
    parts = (f"{low} * {low}", f"2 * {low} * {high}", f"{high} * {high}")
    return histogram.groupBy(TYPE_ID, "cell").agg(
        F.min("units").alias("lowest"),
        F.max("units").alias("highest"),
        F.sum("times").alias("events"),
        _weighted_sum("units").alias("total"),
        array(*map(_weighted_sum, parts)).alias("square_parts"),
    )


def _weighted_sum(value: str) -> Column:
    return expr(f"sum(times * CAST({value} AS DECIMAL(19,0)))")


def _units_to_amount(units: Column, decimal_type: str) -> Column:
    return (units.cast("DECIMAL(28,0)") / _UNITS_PER_AMOUNT).cast(decimal_type)
