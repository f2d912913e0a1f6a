"""Exactly-once ingestion of streaming usage data into warehouse tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, to_date
from pyspark.sql.streaming import DataStreamWriter

from tollbook.operators.pruning import DateRanges
from tollbook.rules import DEFAULT_RULES, Rules
from tollbook.schemas import (
    AMOUNT_TYPE,
    FEED_SCHEMAS,
    REVENUE,
    USAGE_FIELDS,
    WEEK,
    Table,
)
from tollbook.session import run_concurrently
from tollbook.sources.batches import BatchTable
from tollbook.sources.delimited import (
    REJECTED_FILE_SCHEMA,
    REJECTED_LINE_SCHEMA,
    USAGE_FILE_SPEC,
    Delivery,
)
from tollbook.sources.warehouse import Warehouse
from tollbook.streaming.job import StreamJob, for_each_batch
from tollbook.usage.cleaning import filter_dated_events

_USAGE_LINE_SCHEMA = "file_name STRING, line_no BIGINT, " + ", ".join(
    f"{name} STRING" for name in USAGE_FIELDS
)

CLEAN_RECORD_SCHEMA = (
    "record_id BIGINT, received_at TIMESTAMP_NTZ, cell_phone_number STRING, event_time TIMESTAMP_NTZ, "
    f"usage_event_type_id INT, usage_event_revenue {AMOUNT_TYPE}"
)
USAGE_EVENTS = Table(
    "usage_events",
    f"{CLEAN_RECORD_SCHEMA}, revenue_defaulted BOOLEAN, file_name STRING, week_end_date DATE",
    partition_by=(WEEK,),
)
UNDATED_USAGE = Table("undated_usage", FEED_SCHEMAS["usage_records"])


class UsageFileLoader(StreamJob):
    """Loads delimited usage files from ``lines.stream_text`` as they arrive, parsing each with its own header."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.accepted_lines = BatchTable(warehouse, "landed_usage", _USAGE_LINE_SCHEMA)
        self.rejected_lines = BatchTable(
            warehouse, "landed_usage_rejected_lines", REJECTED_LINE_SCHEMA
        )
        self.rejected_files = BatchTable(
            warehouse, "landed_usage_rejected_files", REJECTED_FILE_SCHEMA
        )

    def writers(self, text_stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"landed_usage": for_each_batch(text_stream, self._load)}

    def result(self) -> DataFrame:
        return self.accepted_lines.read()

    def _load(self, batch_df: DataFrame, batch_id: int) -> None:
        delivery = Delivery.of_scan(batch_df, USAGE_FILE_SPEC)
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.accepted_lines.write(delivery.rows(), batch_id),
            lambda: self.rejected_lines.write(delivery.rejected_lines(), batch_id),
            lambda: self.rejected_files.write(delivery.rejected_files(), batch_id),
        )


class UsageIngest(StreamJob):
    """Writes cleaned usage records to a table partitioned by week and quarantines undated records in raw form."""

    def writers(self, usage: DataFrame) -> dict[str, DataStreamWriter]:
        events = self._cleaned(usage.withColumn("raw", struct(*usage.columns)))
        undated_df = events.filter("event_time IS NULL").select("raw.*")
        return {
            USAGE_EVENTS.name: self.warehouse.stream_into(
                USAGE_EVENTS, filter_dated_events(events)
            ),
            UNDATED_USAGE.name: self.warehouse.stream_into(UNDATED_USAGE, undated_df),
        }

    def result(self) -> DataFrame:
        """Return stored and quarantined row counts and stored revenue per file. The counts sum to its input rows."""
        stored_stats = (
            self.warehouse.read_streamed(USAGE_EVENTS)
            .groupBy("file_name")
            .agg(
                count("*").alias("stored_rows"), F.sum(REVENUE).alias("stored_revenue")
            )
        )
        quarantined_stats = (
            self.warehouse.read_streamed(UNDATED_USAGE)
            .groupBy("file_name")
            .agg(count("*").alias("quarantined_rows"))
        )
        file_stats = stored_stats.join(quarantined_stats, "file_name", "full").fillna(0)
        return file_stats.select(
            "file_name", "stored_rows", "quarantined_rows", "stored_revenue"
        )


class UsageDeduplicator(StreamJob):
    """Deduplicates usage records repeated by retried loads, storing each record once.

    Duplicates match on every column, including ``received_at``, so each batch is only checked against
    stored records from the same dates. Unlike streaming ``dropDuplicates``, this needs no state store,
    never drops late records, and collapses large numbers of duplicates map-side before the shuffle.
    """

    def __init__(self, warehouse: Warehouse, rules: Rules = DEFAULT_RULES):
        super().__init__(warehouse, rules)
        # Spark can skip Parquet row groups when filtering on DATE, but not on TIMESTAMP_NTZ.
        self._records = BatchTable(
            warehouse, "unique_usage", f"{CLEAN_RECORD_SCHEMA}, received_on DATE"
        )

    def writers(self, usage: DataFrame) -> dict[str, DataStreamWriter]:
        return {"unique_usage": for_each_batch(usage, self._store_new)}

    def result(self) -> DataFrame:
        return self._records.read().drop("received_on")

    def _store_new(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = batch_df.withColumn("received_on", to_date("received_at"))
        batch_dates = DateRanges.covering(batch_df, "received_on")
        existing_df = self._records.read(before=batch_id).filter(
            batch_dates.contain("received_on")
        )
        deduplicated_df = (
            self._cleaned(batch_df).select(self._records.columns).distinct()
        )
        self._records.write(
            deduplicated_df.join(existing_df, "record_id", "left_anti"), batch_id
        )
