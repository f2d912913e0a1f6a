"""Emit an alert when a subscriber's running weekly revenue first reaches the threshold."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    date_from_unix_date,
    explode,
    expr,
    lit,
    min_by,
    unix_date,
)
from pyspark.sql.streaming import DataStreamWriter

from tollbook.functions.dates import epoch_minutes, timestamp_ntz_literal
from tollbook.operators.columns import union_by_name
from tollbook.operators.partitioning import repartition_without_coalescing
from tollbook.operators.pruning import DateRanges
from tollbook.rules import DEFAULT_RULES, Rules
from tollbook.schemas import AMOUNT_SUM_TYPE, PHONE, REVENUE, WEEK
from tollbook.session import materialize, run_concurrently
from tollbook.sources.batches import BatchTable, UpsertTable
from tollbook.sources.warehouse import Warehouse
from tollbook.streaming.job import StreamJob, for_each_batch
from tollbook.usage.cleaning import label_events, filter_dated_events
from tollbook.usage.qualification import meets_threshold

_KEY_COLUMNS = [PHONE, WEEK]
_PHONE_WEEK_SCHEMA = "cell_phone_number STRING, week_end_date DATE"
_BALANCE_SCHEMA = f"{_PHONE_WEEK_SCHEMA}, revenue {AMOUNT_SUM_TYPE}, events BIGINT"
_ALERT_SCHEMA = f"{_PHONE_WEEK_SCHEMA}, alert_at TIMESTAMP_NTZ, revenue_at_alert {AMOUNT_SUM_TYPE}, events_at_alert BIGINT"
_MIN_BIGINT = -(2**63)


def _sum_measures() -> list[Column]:
    return [
        F.sum("revenue").cast(AMOUNT_SUM_TYPE).alias("revenue"),
        F.sum("events").alias("events"),
    ]


def _aggregate_by_phone_week(df: DataFrame, *extra_keys: str) -> DataFrame:
    return df.groupBy(*_KEY_COLUMNS, *extra_keys).agg(*_sum_measures())


def _materialize_batch_totals(
    amounts: DataFrame,
) -> tuple[DataFrame, datetime | None, DateRanges]:
    """Materialize totals per phone, week and timestamp, observing the latest timestamp and weeks in the same pass."""
    observation = Observation()
    metrics = [
        F.max("received_at").alias("newest"),
        collect_set(unix_date(WEEK)).alias("days"),
    ]
    totals = materialize(
        _aggregate_by_phone_week(amounts, "received_at").observe(observation, *metrics)
    )
    epoch_days = amounts.sparkSession.range(1, numPartitions=1).select(
        explode(lit(observation.get["days"])).alias("day")
    )
    weeks = epoch_days.select(date_from_unix_date("day").alias(WEEK))
    return totals, observation.get["newest"], DateRanges.covering(weeks, WEEK)


class ThresholdAlerts(StreamJob):
    """Emits at most one alert per subscriber and week. Usage must arrive in ``received_at`` order.

    Rows with the same ``received_at`` are evaluated together but may span batches. Rows with the latest
    timestamp are therefore buffered until a later timestamp arrives or :meth:`flush` is called.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        dimension: DataFrame,
        lookup: DataFrame,
        rules: Rules = DEFAULT_RULES,
    ):
        super().__init__(warehouse, rules)
        self._known_phones = dimension.select(PHONE)
        self._lookup = lookup
        self._alerts = BatchTable(warehouse, "threshold_alerts", _ALERT_SCHEMA)
        self._balances = UpsertTable(
            warehouse,
            "alert_balances",
            _BALANCE_SCHEMA,
            key=_KEY_COLUMNS,
            summed=["revenue", "events"],
            sorted_by=WEEK,
        )
        self._held_back = BatchTable(
            warehouse,
            "alert_held_back",
            f"{_BALANCE_SCHEMA}, received_at TIMESTAMP_NTZ",
        )

    def writers(self, usage: DataFrame) -> dict[str, DataStreamWriter]:
        events = label_events(filter_dated_events(self._cleaned(usage)), self._lookup)
        amounts = events.selectExpr(
            *_KEY_COLUMNS, "received_at", f"{REVENUE} AS revenue", "1L AS events"
        )
        return {"threshold_alerts": for_each_batch(amounts, self._process)}

    def flush(self) -> None:
        """Emit alerts for buffered rows. Call once the job has stopped and all rows for their timestamp have arrived.

        The alerts are written under the next batch ID. If the stream resumes, that batch recomputes them.
        """
        batch_id = self._held_back.next_batch_id()
        buffered_totals = self._held_back.read_batches(batch_id - 1)
        self._raise_alerts(
            buffered_totals, DateRanges.covering(buffered_totals, WEEK), batch_id
        )

    def result(self) -> DataFrame:
        return self._alerts.read()

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        totals, latest_ts, weeks = _materialize_batch_totals(
            union_by_name([batch_df, self._held_back.read_batches(batch_id - 1)])
        )
        is_complete = col("received_at") < timestamp_ntz_literal(latest_ts)
        run_concurrently(
            batch_df.sparkSession,
            lambda: self._raise_alerts(totals.filter(is_complete), weeks, batch_id),
            lambda: self._balances.apply(
                _aggregate_by_phone_week(totals.filter(is_complete)), batch_id
            ),
            lambda: self._held_back.write(totals.filter(~is_complete), batch_id),
        )
        self._held_back.keep_only(batch_id - 1, batch_id)

    def _raise_alerts(
        self, totals: DataFrame, weeks: DateRanges, batch_id: int
    ) -> None:
        is_affected_week = weeks.contain(WEEK)
        balances = self._balances.versions(before=batch_id).filter(is_affected_week)
        existing_alerts = self._alerts.read(before=batch_id).filter(is_affected_week)
        crossings = self._first_crossings(totals, balances).join(
            existing_alerts, _KEY_COLUMNS, "left_anti"
        )
        self._alerts.write(crossings.join(self._known_phones, PHONE), batch_id)

    def _first_crossings(self, totals: DataFrame, balances: DataFrame) -> DataFrame:
        """Find the first timestamp per phone and week at which the running total meets the threshold.

        Running totals are computed per minute first, then per timestamp only within minutes that could cross
        the threshold. This keeps a hot key, such as a gateway, from putting all its rows in one window partition.
        """
        threshold = self.rules.threshold
        # Both steps share one scan and shuffle. A nullable join key would add a null filter and force a second scan.
        minute = coalesce(epoch_minutes("received_at"), lit(_MIN_BIGINT))
        totals = repartition_without_coalescing(
            totals, *_KEY_COLUMNS, minute
        ).withColumn("minute", minute)
        new_minutes = totals.groupBy(*_KEY_COLUMNS, "minute").agg(
            *_sum_measures(), expr("sum(greatest(revenue, 0)) AS charges")
        )
        minutes = union_by_name(
            [
                new_minutes,
                _aggregate_by_phone_week(balances).withColumn(
                    "minute", lit(_MIN_BIGINT)
                ),
            ]
        )
        prior_window = (
            Window.partitionBy(*_KEY_COLUMNS)
            .orderBy("minute")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        opening_columns = {
            f"opening_{name}": coalesce(F.sum(name).over(prior_window), lit(0))
            for name in ("revenue", "events")
        }
        was_below_threshold = (col("opening_events") == 0) | ~meets_threshold(
            threshold, "opening_revenue"
        )
        candidate_minutes = (
            minutes.withColumns(opening_columns)
            .filter(
                was_below_threshold
                & meets_threshold(threshold, "opening_revenue + charges")
            )
            .select(*_KEY_COLUMNS, "minute", *opening_columns)
        )

        running_window = Window.partitionBy(*_KEY_COLUMNS, "minute").orderBy(
            "received_at"
        )
        running_df = totals.join(candidate_minutes, [*_KEY_COLUMNS, "minute"]).select(
            *_KEY_COLUMNS,
            col("received_at").alias("alert_at"),
            (col("opening_revenue") + F.sum("revenue").over(running_window)).alias(
                "revenue_at_alert"
            ),
            (col("opening_events") + F.sum("events").over(running_window)).alias(
                "events_at_alert"
            ),
        )
        agg_exprs = [
            min_by(name, "alert_at").alias(name)
            for name in running_df.columns
            if name not in _KEY_COLUMNS
        ]
        return (
            running_df.filter(meets_threshold(threshold, "revenue_at_alert"))
            .groupBy(_KEY_COLUMNS)
            .agg(*agg_exprs)
        )
