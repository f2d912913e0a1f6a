"""Sessionize usage per phone, allowing arbitrarily late events to extend or merge sessions.

``session_window`` would need a watermark, which drops late events, and would sort all events of a
gateway in one task. Instead, events are pre-aggregated into time buckets the size of the session gap.
Events in a bucket always share a session, so only buckets are sorted: by default at most 48 per phone per day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, floor, lit
from pyspark.sql.streaming import DataStreamWriter

from tollbook.functions.dates import epoch_minutes
from tollbook.operators.columns import union_by_name
from tollbook.operators.pruning import DateRanges
from tollbook.rules import DEFAULT_RULES, Rules
from tollbook.schemas import AMOUNT_SUM_TYPE, PHONE, REVENUE
from tollbook.session import materialize
from tollbook.sources.batches import IS_DELETED, UpsertTable
from tollbook.sources.warehouse import Warehouse
from tollbook.streaming.job import StreamJob, for_each_batch
from tollbook.usage.cleaning import filter_dated_events

# ``first_day`` and ``last_day`` bound the dates on which a new event could be merged into the session.
_SESSION_SCHEMA = (
    "cell_phone_number STRING, session_start TIMESTAMP_NTZ, session_end TIMESTAMP_NTZ, "
    f"event_count BIGINT, revenue {AMOUNT_SUM_TYPE}, first_day DATE, last_day DATE"
)


class UsageSessions(StreamJob):
    """Maintains a table of sessions per phone, split on inactivity gaps longer than ``gap_minutes``."""

    def __init__(
        self, warehouse: Warehouse, rules: Rules = DEFAULT_RULES, gap_minutes: int = 30
    ):
        super().__init__(warehouse, rules)
        self._gap_minutes = gap_minutes
        self._gap = f"INTERVAL {gap_minutes} MINUTES"
        self._sessions = UpsertTable(
            warehouse,
            "usage_sessions",
            _SESSION_SCHEMA,
            key=[PHONE, "session_start"],
            sorted_by="first_day",
        )

    def writers(self, usage: DataFrame) -> dict[str, DataStreamWriter]:
        events = filter_dated_events(self._cleaned(usage)).select(
            PHONE, "event_time", REVENUE
        )
        return {"usage_sessions": for_each_batch(events, self._merge)}

    def result(self) -> DataFrame:
        return self._sessions.read().drop("first_day", "last_day")

    def _merge(self, events: DataFrame, batch_id: int) -> None:
        buckets = materialize(self._slots(events.filter(col(PHONE) != "")))
        partial_sessions = union_by_name(
            [
                buckets.withColumn("is_new", lit(True)),
                self._stored_near(buckets, batch_id),
            ]
        )
        date_bounds = [
            f"date(session_start - {self._gap}) AS first_day",
            f"date(session_end + {self._gap}) AS last_day",
        ]
        self._sessions.apply(
            self._changes(partial_sessions).selectExpr("*", *date_bounds), batch_id
        )

    def _slots(self, events: DataFrame) -> DataFrame:
        bucket_id = floor(epoch_minutes("event_time") / self._gap_minutes).alias("slot")
        buckets = events.groupBy(PHONE, bucket_id).agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            count("*").alias("event_count"),
            F.sum(REVENUE).alias("revenue"),
        )
        return buckets.drop("slot")

    def _stored_near(self, buckets: DataFrame, batch_id: int) -> DataFrame:
        """Return stored sessions within one session gap of the time range of their phone's new buckets.

        Sessions only grow, so if one version matches this filter, all newer versions do too.
        """
        time_ranges = buckets.groupBy(PHONE).agg(
            expr(f"min(session_start) - {self._gap} AS earliest"),
            expr(f"max(session_end) + {self._gap} AS latest"),
        )
        date_ranges = DateRanges.covering(
            buckets.selectExpr(
                "stack(2, date(session_start), date(session_end)) AS day"
            ),
            "day",
        )
        versions = self._sessions.versions(before=batch_id).filter(
            date_ranges.overlap("first_day", "last_day")
        )
        overlapping_versions = versions.join(time_ranges, PHONE).filter(
            "session_end >= earliest AND session_start <= latest"
        )
        return self._sessions.resolve(overlapping_versions).drop(
            "first_day", "last_day"
        )

    def _changes(self, partial_sessions: DataFrame) -> DataFrame:
        """Return upserts for sessions with new buckets, and tombstones for stored sessions merged into them."""
        phone_window = Window.partitionBy(PHONE).orderBy("session_start", "is_new")
        max_previous_end = F.max("session_end").over(
            phone_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_session_start = coalesce(
            col("session_start") > max_previous_end + expr(self._gap), lit(True)
        )
        numbered = partial_sessions.withColumn("opens", is_session_start).withColumn(
            "session_no", count_if("opens").over(phone_window)
        )

        session_window = Window.partitionBy(PHONE, "session_no")
        merged = numbered.withColumns(
            {
                "session_end": F.max("session_end").over(session_window),
                "event_count": F.sum("event_count").over(session_window),
                "revenue": F.sum("revenue").over(session_window),
                "has_new": count("is_new").over(session_window) > 0,
                IS_DELETED: ~col("opens"),
            }
        )
        return merged.filter("if(opens, has_new, is_new IS NULL)")
