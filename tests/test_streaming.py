"""Tests that streaming results are independent of arrival order, micro-batch boundaries and crashes."""

import os
import re
from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id, pmod
from tollbook.operators.ranking import number_rows
from tollbook.schemas import FEED_SCHEMAS, USAGE_FIELDS
from tollbook.sources.batches import BatchTable
from tollbook.sources.lines import stream_text
from tollbook.streaming.activations import ActivationUsage
from tollbook.streaming.alerts import ThresholdAlerts
from tollbook.streaming.ingest import UNDATED_USAGE, UsageFileLoader, UsageIngest
from tollbook.streaming.replay import DEFAULT_NUM_BATCHES, ReplayFeed, replay_feeds
from tollbook.streaming.sessions import UsageSessions
from tollbook.streaming.totals import StreamingFact, StreamingWeeklyTotals, WeekCloser


def write_and_crash(table, rows, batch_id, write=BatchTable.write):
    write(table, rows, batch_id)
    raise ConnectionError("a failure made up for the test")


@pytest.fixture
def replay_with_a_crash(monkeypatch):
    """Return a function that replays feeds, failing the second batch after its write but before its commit."""

    def run(job_factory, *feeds):
        streams = [feed.stream for feed in feeds]
        for batch_index in range(DEFAULT_NUM_BATCHES):
            for feed in feeds:
                feed.land(batch_index)
            if batch_index == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="made up"
                ):
                    patch.setattr(BatchTable, "write", write_and_crash)
                    job_factory().catch_up(*streams)
            job_factory().catch_up(*streams)
        return job_factory()

    return run


def shuffle_arrivals(rows):
    """Build an out-of-order replay feed that spreads rows, including duplicates, across batches."""
    return ReplayFeed.of_rows(
        rows, pmod(monotonically_increasing_id(), lit(DEFAULT_NUM_BATCHES))
    )


def make_single_event_batches(spark, *events):
    """Build usage records with a blank phone number from (time, amount) pairs. The record ID is the batch index."""
    rows = [
        (i, "", time, "1", amount, "f", datetime(2025, 2, 1 + i))
        for i, (time, amount) in enumerate(events)
    ]
    return spark.createDataFrame(rows, FEED_SCHEMAS["usage_records"])


def test_refund_with_same_timestamp_in_next_batch_suppresses_alert(
    spark, warehouse, awkward
):
    usage_df = make_single_event_batches(
        spark, ("2025-01-01", "40"), ("2025-01-01", "-20")
    )
    same_arrival_df = usage_df.withColumn(
        "received_at", expr("TIMESTAMP_NTZ'2025-01-02'")
    )
    job_factory = partial(ThresholdAlerts, warehouse, awkward.dimension, awkward.lookup)
    job = replay_feeds(
        job_factory, ReplayFeed.of_rows(same_arrival_df, col("record_id"))
    )
    job.flush()
    assert job.result().collect() == []


def test_refund_removes_week_from_fact_but_keeps_alert(spark, warehouse, awkward):
    usage_df = make_single_event_batches(
        spark, ("2025-01-01", "40"), ("2025-01-02", "-20"), ("2025-01-03", "15")
    )
    feed = ReplayFeed.of_rows(usage_df, col("record_id"))
    fact, alerts = (
        job_cls(warehouse, awkward.dimension, awkward.lookup)
        for job_cls in (StreamingFact, ThresholdAlerts)
    )
    for batch_index, expected in enumerate([[40], [], [35]]):
        feed.land(batch_index)
        fact.catch_up(feed.stream)
        alerts.catch_up(feed.stream)
        alerts.flush()
        assert [row.total_revenue for row in fact.result().collect()] == expected
        assert [row.revenue_at_alert for row in alerts.result().collect()] == [40]


@pytest.mark.parametrize(
    ("name", "revenue", "expected"),
    [
        ("live_fact", "total_revenue", [[40], [], [35]]),
        ("live_weekly_totals", "total_revenue", [[40], [20], [35]]),
        ("on_time_totals", "on_time_revenue", [[40], [20], [35]]),
    ],
)
def test_sql_returns_current_rows_after_each_batch(
    spark, warehouse, awkward, monkeypatch, name, revenue, expected
):
    usage_df = make_single_event_batches(
        spark, ("2025-01-31", "40"), ("2025-02-01", "-20"), ("2025-02-02", "15")
    )
    feed = ReplayFeed.of_rows(usage_df, col("record_id"))
    snapshots = [[]]
    job = {
        "live_fact": lambda: StreamingFact(
            warehouse, awkward.dimension, awkward.lookup
        ),
        "live_weekly_totals": lambda: StreamingWeeklyTotals(warehouse, awkward.lookup),
        "on_time_totals": lambda: WeekCloser(warehouse),
    }[name]()
    for batch_index in range(DEFAULT_NUM_BATCHES):
        feed.land(batch_index)
        if batch_index == 1:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="made up"
            ):
                patch.setattr(BatchTable, "write", write_and_crash)
                job.catch_up(feed.stream)
        assert [
            row[revenue] for row in spark.table(warehouse.sql_name(name)).collect()
        ] == snapshots[-1]
        job.catch_up(feed.stream)
        snapshots.append(
            [row[revenue] for row in spark.table(warehouse.sql_name(name)).collect()]
        )
    assert snapshots[1:] == expected


@pytest.mark.parametrize(
    ("job", "day"),
    [(UsageSessions, "last_day"), (ActivationUsage, "sim_activation_date")],
)
def test_batch_pushes_down_date_filter_when_reading_stored_rows(
    spark, warehouse, awkward, monkeypatch, capsys, job, day
):
    feeds = [
        make_single_event_batches(spark, ("2025-01-07", "1")).withColumn(
            "msisdn", lit("1")
        )
    ]
    feeds += awkward.feeds.subscribers().values() if job is ActivationUsage else []
    monkeypatch.setattr(
        BatchTable, "write", lambda _table, rows, _batch_id: rows.explain("formatted")
    )
    monkeypatch.setattr(
        BatchTable,
        "read_batches",
        lambda table, *_ids: table.read().withColumn("batch_id", lit(0)),
    )
    replay_feeds(
        partial(job, warehouse),
        *[ReplayFeed.of_rows(feed, lit(0), waves=1) for feed in feeds],
        waves=1,
    )
    assert re.search(
        rf"PushedFilters: .*GreaterThanOrEqual\({day},2025-01-0[17]\)",
        capsys.readouterr().out,
    )


def test_late_event_at_exact_gap_boundary_merges_two_sessions(spark, warehouse):
    usage_df = make_single_event_batches(
        spark,
        ("2025-01-05 23:30", "1"),
        ("2025-01-06 00:30", "2"),
        ("2025-01-06 00:00", "4"),
    )
    feed = ReplayFeed.of_rows(usage_df.withColumn("msisdn", lit("1")), col("record_id"))
    sessions_df = replay_feeds(partial(UsageSessions, warehouse), feed).result()
    assert sessions_df.collect() == [
        ("1", datetime(2025, 1, 5, 23, 30), datetime(2025, 1, 6, 0, 30), 3, 7)
    ]


def test_loads_late_arriving_file_with_old_modification_time(
    spark, warehouse, tmp_path
):
    landing_dir = tmp_path / "landing"
    loader = UsageFileLoader(warehouse)
    landing_dir.mkdir()
    for name, modified_at in (
        ("new.csv", datetime(2025, 2, 1)),
        ("late.csv", datetime(2024, 11, 1)),
    ):
        (landing_dir / name).write_text(f"{';'.join(USAGE_FIELDS)}\n1;2;3;4")
        os.utime(landing_dir / name, (modified_at.timestamp(), modified_at.timestamp()))
        loader.catch_up(stream_text(spark, str(landing_dir)))
    assert sorted(row.file_name for row in loader.result().collect()) == [
        "late.csv",
        "new.csv",
    ]


def test_batch_of_small_files_writes_one_file_per_week_partition(
    spark, warehouse, tmp_path
):
    usage_df = make_single_event_batches(
        spark, *[("2025-01-01", "1"), ("2025-01-08", "2")] * 6
    )
    job = replay_feeds(
        partial(UsageIngest, warehouse),
        ReplayFeed.of_rows(usage_df, lit(0), waves=1, rows_per_file=1),
        waves=1,
    )
    assert job.result().collect() == [("f", 12, 0, 18)]
    partitions = sorted(
        file.parent.name
        for file in (tmp_path / "warehouse" / "usage_events").rglob("*.parquet")
    )
    assert partitions == ["week_end_date=2025-01-05", "week_end_date=2025-01-12"]


def test_undated_rows_are_quarantined_with_their_raw_text(spark, warehouse):
    usage_df = make_single_event_batches(spark, ("2025-01-01", "5"), ("####", "R5,00"))
    job = replay_feeds(
        partial(UsageIngest, warehouse), ReplayFeed.of_rows(usage_df, col("record_id"))
    )
    assert job.result().collect() == [("f", 1, 1, 5)]
    assert warehouse.read_streamed(UNDATED_USAGE).collect() == usage_df.collect()[1:]
