"""Predefined streaming queries. Each replays the feeds in ``data_dir`` through a job and returns its output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tollbook.plans.layers import Layers
from tollbook.session import materialize, run_concurrently
from tollbook.sources.feeds import FeedReader
from tollbook.sources.lines import with_archived_line_numbers
from tollbook.sources.warehouse import Warehouse
from tollbook.streaming.activations import ActivationUsage
from tollbook.streaming.alerts import ThresholdAlerts
from tollbook.streaming.ingest import UsageDeduplicator, UsageFileLoader, UsageIngest
from tollbook.streaming.replay import ReplayFeed, replay_feeds
from tollbook.streaming.sessions import UsageSessions
from tollbook.streaming.totals import (
    StreamingFact,
    StreamingMasters,
    StreamingWeeklyTotals,
    WeekCloser,
)


def stream_usage_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest usage files with mixed layouts from a landing directory, loading each exactly once."""
    archive = FeedReader(spark, data_dir).read("usage_lines")
    loader = replay_feeds(
        partial(UsageFileLoader, Warehouse.fresh(spark)), ReplayFeed.of_files(archive)
    )
    return with_archived_line_numbers(loader.result(), archive)


def stream_usage_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cleaned usage into a table partitioned by week, quarantine undated rows, and count both."""
    return replay_feeds(
        partial(UsageIngest, Warehouse.fresh(spark)), _build_usage_feed(spark, data_dir)
    ).result()


def stream_deduplicate_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate rows from retried loads so that each record is emitted once."""
    return replay_feeds(
        partial(UsageDeduplicator, Warehouse.fresh(spark)),
        _build_usage_feed(spark, data_dir),
    ).result()


def stream_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each phone's weekly revenue, call and SMS totals as usage arrives."""
    job_factory = partial(
        StreamingWeeklyTotals, Warehouse.fresh(spark), Layers(spark, data_dir).lookup
    )
    return replay_feeds(job_factory, _build_usage_feed(spark, data_dir)).result()


def stream_qualifying_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert qualifying weeks and delete those that fall below the threshold after refunds."""
    layers = Layers(spark, data_dir)
    job_factory = partial(
        StreamingFact,
        Warehouse.fresh(spark),
        materialize(layers.dimension),
        layers.lookup,
    )
    return replay_feeds(job_factory, _build_usage_feed(spark, data_dir)).result()


def stream_week_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finalize weekly totals after a three-day grace period and route late events to a corrections table."""
    return replay_feeds(
        partial(WeekCloser, Warehouse.fresh(spark)), _build_usage_feed(spark, data_dir)
    ).result()


def stream_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert as soon as a subscriber's running weekly revenue reaches the threshold."""
    layers = Layers(spark, data_dir)
    job_factory = partial(
        ThresholdAlerts,
        Warehouse.fresh(spark),
        materialize(layers.dimension),
        layers.lookup,
    )
    alert_job = replay_feeds(job_factory, _build_usage_feed(spark, data_dir))
    alert_job.flush()
    return alert_job.result()


def stream_usage_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each phone's events and return each session's time range and revenue."""
    return replay_feeds(
        partial(UsageSessions, Warehouse.fresh(spark)),
        _build_usage_feed(spark, data_dir),
    ).result()


def stream_master_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one master record per phone from the three subscriber source streams."""
    return replay_feeds(
        partial(StreamingMasters, Warehouse.fresh(spark)),
        *_build_subscriber_feeds(spark, data_dir)
    ).result()


def stream_activation_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the subscriber and usage streams to track each SIM's first seven days after activation."""
    usage_feed, subscriber_feeds = run_concurrently(
        spark,
        partial(_build_usage_feed, spark, data_dir),
        partial(_build_subscriber_feeds, spark, data_dir),
    )
    return replay_feeds(
        partial(ActivationUsage, Warehouse.fresh(spark)), usage_feed, *subscriber_feeds
    ).result()


def _build_usage_feed(spark: SparkSession, data_dir: str) -> ReplayFeed:
    return ReplayFeed.in_order_of(
        FeedReader(spark, data_dir).read("usage_records"), "received_at"
    )


def _build_subscriber_feeds(spark: SparkSession, data_dir: str) -> list[ReplayFeed]:
    feeds = FeedReader(spark, data_dir).subscribers().values()
    return run_concurrently(
        spark,
        *[partial(ReplayFeed.in_order_of, feed, "delivery_date") for feed in feeds]
    )
