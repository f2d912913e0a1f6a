"""Stateful aggregations for running totals and master records. Each micro-batch upserts the changed rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, date_add, expr, to_date
from pyspark.sql.streaming import DataStreamWriter

from tollbook.rules import DEFAULT_RULES, SOURCE_SYSTEMS, Rules
from tollbook.schemas import (
    AMOUNT_SUM_TYPE,
    DIMENSION,
    FACT_PHONE,
    PHONE,
    QUALIFYING_WEEK_SCHEMA,
    REVENUE,
    WEEK,
    Table,
)
from tollbook.sources.batches import IS_DELETED, UpsertTable
from tollbook.sources.warehouse import Warehouse
from tollbook.streaming.ingest import CLEAN_RECORD_SCHEMA
from tollbook.streaming.job import StreamJob, for_each_batch
from tollbook.subscribers.cleaning import clean_records, combine_sources
from tollbook.subscribers.mastering import select_masters
from tollbook.usage.cleaning import label_events, filter_dated_events
from tollbook.usage.qualification import (
    fact_columns,
    is_qualifying_week,
    meets_threshold,
)
from tollbook.usage.totals import WEEKLY_TOTAL_SCHEMA, weekly_totals

CORRECTIONS = Table("week_corrections", f"{CLEAN_RECORD_SCHEMA}, week_end_date DATE")


class StreamingWeeklyTotals(StreamJob):
    """Maintains weekly totals per phone. An event updates its event-time week however late it arrives."""

    def __init__(
        self, warehouse: Warehouse, lookup: DataFrame, rules: Rules = DEFAULT_RULES
    ):
        super().__init__(warehouse, rules)
        self._lookup = lookup
        self._totals = UpsertTable(
            warehouse, "live_weekly_totals", WEEKLY_TOTAL_SCHEMA, key=[PHONE, WEEK]
        )

    def writers(self, usage: DataFrame) -> dict[str, DataStreamWriter]:
        totals = weekly_totals(
            label_events(filter_dated_events(self._cleaned(usage)), self._lookup)
        )
        return {"live_weekly_totals": for_each_batch(totals, self._totals.apply)}

    def result(self) -> DataFrame:
        return self._totals.read()


class StreamingFact(StreamJob):
    """Upserts qualifying weeks and deletes those that fall below the threshold after refunds."""

    def __init__(
        self,
        warehouse: Warehouse,
        dimension: DataFrame,
        lookup: DataFrame,
        rules: Rules = DEFAULT_RULES,
    ):
        super().__init__(warehouse, rules)
        self._dimension = dimension
        self._lookup = lookup
        self._fact = UpsertTable(
            warehouse,
            "live_fact",
            QUALIFYING_WEEK_SCHEMA,
            key=[FACT_PHONE, "reporting_date"],
        )

    def writers(self, usage: DataFrame) -> dict[str, DataStreamWriter]:
        events = label_events(filter_dated_events(self._cleaned(usage)), self._lookup)
        totals = weekly_totals(events, expr(f"sum(greatest({REVENUE}, 0)) AS charges"))
        return {"live_fact": for_each_batch(totals, self._restate)}

    def result(self) -> DataFrame:
        return self._fact.read()

    def _restate(self, changed_totals: DataFrame, batch_id: int) -> None:
        threshold = self.rules.threshold
        # A week whose charges before refunds are below the threshold was never stored, so it needs no tombstone.
        candidate_weeks = changed_totals.filter(
            meets_threshold(threshold, "charges")
        ).join(self._dimension, PHONE)
        self._fact.apply(
            candidate_weeks.select(
                *fact_columns(), (~is_qualifying_week(threshold)).alias(IS_DELETED)
            ),
            batch_id,
        )


class WeekCloser(StreamJob):
    """Finalizes each week's totals ``grace_days`` after it ends on Sunday and stores late events as corrections.

    An event's lateness depends only on its own ``received_at``, not on other events or batch boundaries.
    """

    def __init__(
        self, warehouse: Warehouse, rules: Rules = DEFAULT_RULES, grace_days: int = 3
    ):
        super().__init__(warehouse, rules)
        self._grace_days = grace_days
        ddl = f"cell_phone_number STRING, week_end_date DATE, on_time_events BIGINT, on_time_revenue {AMOUNT_SUM_TYPE}"
        self._on_time = UpsertTable(warehouse, "on_time_totals", ddl, key=[PHONE, WEEK])

    def writers(self, usage: DataFrame) -> dict[str, DataStreamWriter]:
        events = filter_dated_events(self._cleaned(usage))
        is_late = to_date("received_at") > date_add(WEEK, self._grace_days)
        return {
            "on_time_totals": for_each_batch(
                self._totals(events.filter(~is_late), "on_time"), self._on_time.apply
            ),
            CORRECTIONS.name: self.warehouse.stream_into(
                CORRECTIONS, events.filter(is_late)
            ),
        }

    def result(self) -> DataFrame:
        """Return each week's on-time and late totals, and whether late events would change its qualification."""
        late_totals = self._totals(self.warehouse.read_streamed(CORRECTIONS), "late")
        combined_totals = (
            self._on_time.read().join(late_totals, [PHONE, WEEK], "full").fillna(0)
        )
        threshold = self.rules.threshold
        qualification_changed = meets_threshold(
            threshold, "on_time_revenue"
        ) != meets_threshold(threshold, "on_time_revenue + late_revenue")
        return combined_totals.withColumn("verdict_changed", qualification_changed)

    @staticmethod
    def _totals(events: DataFrame, prefix: str) -> DataFrame:
        return events.groupBy(PHONE, WEEK).agg(
            count("*").alias(f"{prefix}_events"),
            F.sum(REVENUE).alias(f"{prefix}_revenue"),
        )


class StreamingMasters(StreamJob):
    """Maintains one master record per phone. Expects one stream per source system, in ``SOURCE_SYSTEMS`` order."""

    def __init__(self, warehouse: Warehouse, rules: Rules = DEFAULT_RULES):
        super().__init__(warehouse, rules)
        self._masters = UpsertTable(
            warehouse,
            "live_dimension",
            f"{DIMENSION.ddl}, record_count BIGINT",
            key=[PHONE],
        )

    def writers(self, *sources: DataFrame) -> dict[str, DataStreamWriter]:
        streams = {
            source.name: stream
            for source, stream in zip(SOURCE_SYSTEMS, sources, strict=True)
        }
        masters = select_masters(
            clean_records(combine_sources(streams), self.rules.priorities)
        )
        return {"live_dimension": for_each_batch(masters, self._masters.apply)}

    def result(self) -> DataFrame:
        return self._masters.read()
