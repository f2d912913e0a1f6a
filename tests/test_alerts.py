"""Tests for threshold alerts: rows read per micro-batch and edge-case handling. All usage data is synthetic."""

from datetime import datetime
from functools import partial

from pyspark.sql.functions import col

from tests.executed_plans import count_rows_read
from tollbook.schemas import FEED_SCHEMAS
from tollbook.streaming.alerts import ThresholdAlerts
from tollbook.streaming.replay import ReplayFeed, replay_feeds


def make_blank_phone_df(spark):
    return spark.sql("SELECT '' AS cell_phone_number")


def make_batched_events(spark, events):
    """Build a replay feed from (batch ID, event time, amount, arrival time) tuples.

    Every record has a null phone number and uses its batch ID as its record ID.
    """
    rows = [
        (batch_id, None, event_time, "1", amount, "f", arrival_time)
        for batch_id, event_time, amount, arrival_time in events
    ]
    return ReplayFeed.of_rows(
        spark.createDataFrame(rows, FEED_SCHEMAS["usage_records"]), col("record_id")
    )


def test_batch_reads_aggregates_once_per_output_table(
    spark, warehouse, awkward, as_on_a_cluster
):
    events = [
        (0, "2025-01-01", "1", datetime(2025, 1, 2, 0, *divmod(second, 60)))
        for second in range(3000)
    ]
    feed = make_batched_events(spark, events)
    job = ThresholdAlerts(warehouse, make_blank_phone_df(spark), awkward.lookup)
    feed.land(0)
    # One scan of the events, plus one scan of their aggregates each for the alerts, balances and deferred timestamp.
    assert count_rows_read(spark, lambda: job.catch_up(feed.stream)) // len(events) == 4
    assert [
        (row.alert_at.second, row.events_at_alert) for row in job.result().collect()
    ] == [(29, 30)]


def test_alerts_handle_edge_case_rows_after_undated_batch(spark, warehouse, awkward):
    timestamp = partial(
        datetime, 2025, 3, 9, 2, 30
    )  # Falls in the session time zone's DST gap.
    events = [
        (0, None, "99", timestamp(0)),
        (1, "2025-01-01", "99", None),
        *[(1, "2025-01-01", "10", timestamp(1))] * 2,
        (1, "2025-01-01", None, timestamp(2)),
        (1, "31/12/9999", "20", timestamp(1)),
        (2, "31/12/9999", "10", timestamp(4, 2)),
        (2, "2025-01-01", "10", timestamp(3)),
        (2, "2025-01-01", "-10", timestamp(4, 1)),
    ]
    job = replay_feeds(
        partial(ThresholdAlerts, warehouse, make_blank_phone_df(spark), awkward.lookup),
        make_batched_events(spark, events),
    )

    def collect_alerts():
        return sorted(
            job.result()
            .select("alert_at", "revenue_at_alert", "events_at_alert")
            .collect()
        )

    assert collect_alerts() == [(timestamp(3), 30, 4)]
    job.flush()
    assert collect_alerts() == [(timestamp(3), 30, 4), (timestamp(4, 2), 30, 2)]
