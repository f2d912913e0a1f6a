"""Track each SIM's usage just after activation, whether the subscriber record or the usage arrives first.

An unbounded stream-stream join would keep every event in state and skew all of a gateway's events into
one task. Instead, usage is stored as daily aggregates, and each batch joins only new rows to stored ones.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, explode, lit, sequence
from pyspark.sql.streaming import DataStreamWriter

from tollbook.operators.columns import union_by_name
from tollbook.operators.joins import join_salted
from tollbook.operators.pruning import DateRanges
from tollbook.rules import DEFAULT_RULES, SOURCE_SYSTEMS, Rules
from tollbook.schemas import AMOUNT_SUM_TYPE, PHONE, REVENUE
from tollbook.session import materialize, run_concurrently
from tollbook.sources.batches import BatchTable
from tollbook.sources.warehouse import Warehouse
from tollbook.streaming.job import StreamJob, for_each_batch
from tollbook.subscribers.cleaning import clean_records, combine_sources
from tollbook.usage.cleaning import filter_dated_events

_SIM_SCHEMA = "source_system_name STRING, uniqueid BIGINT, cell_phone_number STRING, sim_activation_date DATE"
_USAGE_SCHEMA = (
    f"first_event_time TIMESTAMP_NTZ, event_count BIGINT, revenue {AMOUNT_SUM_TYPE}"
)


def _aggregate_usage(df: DataFrame, key_columns: list[str]) -> DataFrame:
    return df.groupBy(key_columns).agg(
        F.min("first_event_time").alias("first_event_time"),
        F.sum("event_count").alias("event_count"),
        F.sum("revenue").cast(AMOUNT_SUM_TYPE).alias("revenue"),
    )


class ActivationUsage(StreamJob):
    """Aggregates each subscriber record's phone usage over the first ``days`` days from activation.

    Takes the usage stream, followed by one stream per source system in ``SOURCE_SYSTEMS`` order.
    """

    def __init__(
        self, warehouse: Warehouse, rules: Rules = DEFAULT_RULES, days: int = 7
    ):
        super().__init__(warehouse, rules)
        self._days = days
        self._sims = BatchTable(warehouse, "activated_sims", _SIM_SCHEMA)
        self._daily = BatchTable(
            warehouse,
            "daily_usage",
            f"cell_phone_number STRING, event_date DATE, {_USAGE_SCHEMA}",
        )
        self._matches = BatchTable(
            warehouse, "activation_usage", f"{_SIM_SCHEMA}, {_USAGE_SCHEMA}"
        )

    def writers(
        self, usage: DataFrame, *source_streams: DataFrame
    ) -> dict[str, DataStreamWriter]:
        streams = {
            source.name: stream
            for source, stream in zip(SOURCE_SYSTEMS, source_streams, strict=True)
        }
        sims = clean_records(combine_sources(streams)).select(self._sims.columns)
        events = filter_dated_events(self._cleaned(usage)).selectExpr(
            PHONE,
            "event_date",
            "event_time AS first_event_time",
            "1L AS event_count",
            f"{REVENUE} AS revenue",
        )
        return {
            "activation_usage": for_each_batch(
                union_by_name([sims, events]), self._match
            )
        }

    def result(self) -> DataFrame:
        return _aggregate_usage(self._matches.read(), self._sims.columns)

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(
            _aggregate_usage(
                batch_df.filter(col(PHONE) != ""), [*self._sims.columns, "event_date"]
            )
        )
        new_sims = batch_df.filter("sim_activation_date IS NOT NULL").select(
            self._sims.columns
        )
        new_usage = batch_df.filter("event_date IS NOT NULL").select(
            self._daily.columns
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: self._sims.write(
                new_sims.sortWithinPartitions("sim_activation_date"), batch_id
            ),
            lambda: self._daily.write(
                new_usage.sortWithinPartitions("event_date"), batch_id
            ),
            lambda: self._matches.write(
                self._new_matches(new_sims, new_usage, batch_id), batch_id
            ),
        )

    def _new_matches(
        self, new_sims: DataFrame, new_usage: DataFrame, batch_id: int
    ) -> DataFrame:
        """Join new usage to all SIMs and new SIMs to earlier usage, pruning stored rows by date."""
        new_windows = self._first_days(new_sims)
        usage_dates, window_dates = (
            DateRanges.covering(df, "event_date") for df in (new_usage, new_windows)
        )
        overlaps_usage = usage_dates.reaching_back(self._days - 1).contain(
            "sim_activation_date"
        )
        candidate_sims = union_by_name(
            [new_sims, self._sims.read(before=batch_id)]
        ).filter(overlaps_usage)
        join_pairs = [
            (self._first_days(candidate_sims), new_usage),
            (
                new_windows,
                self._daily.read(before=batch_id).filter(
                    window_dates.contain("event_date")
                ),
            ),
        ]
        return union_by_name(
            join_salted(*pair, [PHONE, "event_date"], spread_by=["uniqueid"])
            for pair in join_pairs
        )

    def _first_days(self, sims: DataFrame) -> DataFrame:
        exploded_df = sims.withColumn(
            "day_no", explode(sequence(lit(0), lit(self._days - 1)))
        )
        return exploded_df.withColumn(
            "event_date", date_add("sim_activation_date", "day_no")
        )
