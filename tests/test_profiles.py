"""Tests for how subscriber profile aggregation is distributed across tasks, using synthetic usage."""

from tests.executed_plans import collect_plan_metrics
from tollbook.campaign.behaviour import build_subscriber_profiles
from tollbook.session import shuffle_partitions
from tollbook.usage.cleaning import clean_events, label_events, filter_dated_events


def test_hot_key_is_aggregated_across_shuffle_partitions_not_input_partitions(
    spark, awkward
):
    usage = spark.range(640, numPartitions=64).selectExpr(
        "'0900000001' AS msisdn",
        "'06/01/2025' AS usage_event_date_time",
        "'1' AS usage_event_type_id",
        "'0.50' AS usage_event_revenue",
    )
    dimension = spark.createDataFrame(
        [("0900000001", "Port")], "cell_phone_number STRING, region STRING"
    )
    result = build_subscriber_profiles(
        label_events(filter_dated_events(clean_events(usage)), awkward.lookup),
        dimension,
    )

    # Each aggregation task outputs two groups: one for the week and one for the event type.
    assert max(
        collect_plan_metrics(result, "HashAggregate", "numOutputRows")
    ) == 2 * shuffle_partitions(spark)
    aggregates = result.select(
        "event_count",
        "active_days",
        "total_revenue",
        "main_type_id",
        "qualifying_weeks",
    )
    assert aggregates.collect() == [(640, 1, 320, 1, 1)]
