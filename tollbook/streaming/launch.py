"""Registry of streaming jobs by name, each with its input streams.

A streaming feed is a directory monitored for new files. Delimited usage files arrive in ``usage_files``.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tollbook.plans.layers import Layers
from tollbook.rules import SOURCE_SYSTEMS
from tollbook.session import materialize
from tollbook.sources.lines import stream_text
from tollbook.sources.warehouse import Warehouse
from tollbook.streaming.activations import ActivationUsage
from tollbook.streaming.alerts import ThresholdAlerts
from tollbook.streaming.ingest import UsageDeduplicator, UsageFileLoader, UsageIngest
from tollbook.streaming.job import StreamJob
from tollbook.streaming.sessions import UsageSessions
from tollbook.streaming.totals import (
    StreamingFact,
    StreamingMasters,
    StreamingWeeklyTotals,
    WeekCloser,
)

BATCH_LIMIT_SETTING = "spark.tollbook.maxBatchBytes"
DEFAULT_BATCH_LIMIT = 64 * 1024**3


def _get_batch_limit(layers: Layers) -> int:
    return int(
        layers.feeds.spark.conf.get(BATCH_LIMIT_SETTING, str(DEFAULT_BATCH_LIMIT))
    )


def _read_file_streams(layers: Layers) -> list[DataFrame]:
    return [
        stream_text(
            layers.feeds.spark,
            f"{layers.feeds.folder}/usage_files",
            _get_batch_limit(layers),
        )
    ]


def _read_usage_streams(layers: Layers) -> list[DataFrame]:
    return [layers.feeds.stream("usage_records", _get_batch_limit(layers))]


def _read_subscriber_streams(layers: Layers) -> list[DataFrame]:
    return [
        layers.feeds.stream(source.feed, _get_batch_limit(layers))
        for source in SOURCE_SYSTEMS
    ]


def _masters(layers: Layers) -> DataFrame:
    """Materialize a snapshot of the dimension at job start to avoid recomputing it for every micro-batch."""
    return materialize(layers.dimension)


JOBS: dict[str, Callable[[Warehouse, Layers], tuple[StreamJob, list[DataFrame]]]] = {
    "files": lambda warehouse, layers: (
        UsageFileLoader(warehouse),
        _read_file_streams(layers),
    ),
    "ingest": lambda warehouse, layers: (
        UsageIngest(warehouse, layers.rules),
        _read_usage_streams(layers),
    ),
    "deduplicate": lambda warehouse, layers: (
        UsageDeduplicator(warehouse, layers.rules),
        _read_usage_streams(layers),
    ),
    "totals": lambda warehouse, layers: (
        StreamingWeeklyTotals(warehouse, layers.lookup, layers.rules),
        _read_usage_streams(layers),
    ),
    "fact": lambda warehouse, layers: (
        StreamingFact(warehouse, _masters(layers), layers.lookup, layers.rules),
        _read_usage_streams(layers),
    ),
    "alerts": lambda warehouse, layers: (
        ThresholdAlerts(warehouse, _masters(layers), layers.lookup, layers.rules),
        _read_usage_streams(layers),
    ),
    "week-close": lambda warehouse, layers: (
        WeekCloser(warehouse, layers.rules),
        _read_usage_streams(layers),
    ),
    "sessions": lambda warehouse, layers: (
        UsageSessions(warehouse, layers.rules),
        _read_usage_streams(layers),
    ),
    "masters": lambda warehouse, layers: (
        StreamingMasters(warehouse, layers.rules),
        _read_subscriber_streams(layers),
    ),
    "activations": lambda warehouse, layers: (
        ActivationUsage(warehouse, layers.rules),
        _read_usage_streams(layers) + _read_subscriber_streams(layers),
    ),
}
