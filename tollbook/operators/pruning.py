"""Prune a large stored table to the dates affected by new rows before any shuffle."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag, lit, unix_date


@dataclass(frozen=True)
class DateRanges:
    """Inclusive date ranges that build predicates for Parquet pushdown and partition pruning.

    Bounds are days since the Unix epoch, because the week of the sentinel 31/12/9999 ends after Python's maximum date.
    """

    ends: tuple[tuple[int, int], ...]

    @classmethod
    def covering(cls, df: DataFrame, date_col: str, max_ranges: int = 32) -> DateRanges:
        """Cover the dates in ``date_col`` with at most ``max_ranges`` ranges, splitting at the widest gaps."""
        # Unpartitioned windows are safe here: the number of distinct dates is bounded regardless of row count.
        days = df.select(unix_date(date_col).alias("day")).dropna().distinct()
        previous_day = lag("day").over(Window.orderBy("day")).alias("earlier")
        gaps = days.select(
            "day", previous_day, F.max("day").over(Window.partitionBy()).alias("last")
        )
        start_rows = sorted(
            gaps.orderBy(expr("day - earlier").desc_nulls_first(), "day").take(
                max_ranges
            )
        )
        end_days = [row.earlier for row in start_rows[1:]] + [
            row.last for row in start_rows[-1:]
        ]
        return cls(
            tuple(
                (row.day, end_day)
                for row, end_day in zip(start_rows, end_days, strict=True)
            )
        )

    def reaching_back(self, lookback_days: int) -> DateRanges:
        """Return the ranges with each start moved ``lookback_days`` earlier."""
        return DateRanges(
            tuple((start - lookback_days, end) for start, end in self.ends)
        )

    def contain(self, date_col: str) -> Column:
        """Return a predicate that is true when ``date_col`` falls within any range."""
        return self.overlap(date_col, date_col)

    def overlap(self, start_col: str, end_col: str) -> Column:
        """Return a predicate that is true when the period from ``start_col`` to ``end_col`` overlaps any range."""
        predicates = [
            expr(
                f"{end_col} >= date_from_unix_date({start}) AND {start_col} <= date_from_unix_date({end})"
            )
            for start, end in self.ends
        ]
        return reduce(or_, predicates, lit(False))
