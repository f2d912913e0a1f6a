"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tollbook.rules import DEFAULT_RULES, Rules
from tollbook.session import scratch_scope
from tollbook.sources.warehouse import Warehouse
from tollbook.usage.cleaning import clean_events


def for_each_batch(
    stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return an update-mode writer that calls ``process_batch`` on each micro-batch, then frees its scratch space."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    return stream.writeStream.outputMode("update").foreachBatch(process_with_cleanup)


class StreamJob(ABC):
    """Base class for jobs made up of one or more streaming queries that write to a warehouse.

    Checkpoints are stored alongside the tables, so a new job on the same warehouse resumes where the
    previous one stopped, without losing or duplicating rows.
    """

    def __init__(self, warehouse: Warehouse, rules: Rules = DEFAULT_RULES):
        self.warehouse = warehouse
        self.rules = rules

    @abstractmethod
    def writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the writers for the input streams, keyed by names that are unique within the warehouse."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has written so far."""

    def start(self, *streams: DataFrame, **trigger: Any) -> list[StreamingQuery]:
        """Start the queries with a trigger such as ``processingTime="5 minutes"``."""
        return [
            writer.option(
                "checkpointLocation",
                f"{self.warehouse.folder}/stream_checkpoints/{name}",
            )
            .trigger(**trigger)
            .start()
            for name, writer in self.writers(*streams).items()
        ]

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available data, then stop. If one query fails, the others are stopped too."""
        queries = self.start(*streams, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def flush(self) -> None:
        """Process rows that a stopped job buffered while awaiting the rest of the latest delivery. No-op by default."""

    def _cleaned(self, usage: DataFrame) -> DataFrame:
        return clean_events(usage, self.rules.decimal_comma)
