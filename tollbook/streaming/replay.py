"""Replay stored feeds through a streaming job, for a backfill or to test a deployment.

A feed's rows are delivered unchanged as files in several batches (``waves``). The job runs after each
batch and stops, so a replay also verifies checkpoint recovery.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, floor, lit, pmod

from tollbook import filesystem
from tollbook.functions.dates import epoch_minutes
from tollbook.session import run_concurrently, create_scratch_folder
from tollbook.sources.feeds import file_stream_reader
from tollbook.sources.lines import stream_text, write_lines
from tollbook.streaming.job import StreamJob

DEFAULT_NUM_BATCHES = 3
_BATCH_COLUMN = "wave"
# Smaller files don't justify the overhead of a separate task.
_MIN_ROWS_PER_FILE = 25_000

Job = TypeVar("Job", bound=StreamJob)


@dataclass(frozen=True)
class ReplayFeed:
    """Staged feed files, moved one batch at a time into the landing directory that ``stream`` reads."""

    folder: str
    stream: DataFrame

    @classmethod
    def of_rows(
        cls,
        df: DataFrame,
        batch_expr: Column,
        waves: int = DEFAULT_NUM_BATCHES,
        rows_per_file: int = 0,
    ) -> ReplayFeed:
        """Stage rows as Parquet files, split by the zero-based batch index given by ``batch_expr``."""
        spark = df.sparkSession
        folder = _create_temp_folder(spark)

        def stage_batch(batch_index: int) -> None:
            writer = df.filter(batch_expr == batch_index).write.option(
                "maxRecordsPerFile", rows_per_file
            )
            writer.parquet(f"{folder}/held/{_BATCH_COLUMN}={batch_index}")

        # One scan per batch is cheaper than the sort required by a single partitioned write.
        run_concurrently(
            spark, *[partial(stage_batch, batch_index) for batch_index in range(waves)]
        )
        return cls(
            folder,
            file_stream_reader(spark).schema(df.schema).parquet(f"{folder}/landed"),
        )

    @classmethod
    def in_order_of(
        cls, df: DataFrame, arrival_col: str, waves: int = DEFAULT_NUM_BATCHES
    ) -> ReplayFeed:
        """Stage rows in batches of equal duration, ordered by a date or timestamp column.

        Each batch is split into enough files to use every core, even if the feed is a single file.
        """
        arrival_minute = epoch_minutes(arrival_col)
        min_minute, max_minute, row_count = (
            value or 0
            for value in df.agg(
                F.min(arrival_minute), F.max(arrival_minute), count("*")
            ).first()
        )
        rows_per_file = max(
            row_count // (waves * df.sparkSession.sparkContext.defaultParallelism),
            _MIN_ROWS_PER_FILE,
        )
        return cls.of_rows(
            df,
            floor(
                (arrival_minute - min_minute) * waves / (max_minute - min_minute + 1)
            ),
            waves,
            rows_per_file,
        )

    @classmethod
    def of_files(cls, lines: DataFrame, waves: int = DEFAULT_NUM_BATCHES) -> ReplayFeed:
        """Stage lines as complete text files, assigned to batches by a hash of the file name."""
        folder = _create_temp_folder(lines.sparkSession)
        write_lines(
            lines.withColumn(_BATCH_COLUMN, pmod(F.hash("file_name"), lit(waves))),
            f"{folder}/held",
            [_BATCH_COLUMN],
        )
        return cls(folder, stream_text(lines.sparkSession, f"{folder}/landed"))

    def land(self, batch_index: int) -> None:
        """Move one batch's staged files into the landing directory."""
        spark = self.stream.sparkSession
        staging_path = f"{self.folder}/held/{_BATCH_COLUMN}={batch_index}"
        if filesystem.exists(spark, staging_path):
            filesystem.move(spark, staging_path, f"{self.folder}/landed/{batch_index}")


def replay_feeds(
    job_factory: Callable[[], Job], *feeds: ReplayFeed, waves: int = DEFAULT_NUM_BATCHES
) -> Job:
    """Deliver the batches in order, process each with a new job instance, and return the last job."""
    for batch_index in range(waves):
        for feed in feeds:
            feed.land(batch_index)
        job = job_factory()
        job.catch_up(*[feed.stream for feed in feeds])
    return job


def _create_temp_folder(spark: SparkSession) -> str:
    folder = create_scratch_folder(spark, "arrivals")
    filesystem.make_folder(spark, f"{folder}/landed")
    return folder
