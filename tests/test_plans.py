"""Tests for the physical plan properties that determine whether a query scales to much larger inputs."""

import re

import pytest

from tollbook.catalog import discover_queries
from tollbook.session import materialize, shuffle_partitions

# Queries that run as a single physical plan from the source feeds to the result.
SINGLE_PASS_QUERIES = [
    "weekly_usage_totals",
    "revenue_by_region_week",
    "revenue_pivot",
    "revenue_reconciliation",
    "qualification_rate",
    "qualification_streaks",
    "qualification_transitions",
    "threshold_sensitivity",
    "activation_cohorts",
    "near_miss_subscribers",
    "dormant_subscribers",
    "rolling_seven_day_qualifiers",
    "pooled_person_qualifiers",
    "subscriber_profile",
    "usage_mix_by_age",
    "usage_before_activation",
    "usage_file_quality",
    "fact_region_as_of",
    "fact_without_repeats",
    "trace_usage_files",
    "week_completeness",
    "clock_fault_repairs",
    "time_to_first_reward",
    "approx_active_subscribers",
    "approx_heavy_phones",
    "campaign_uplift",
]


@pytest.fixture
def plan_of(spark, sample_dir, configure, capsys):
    configure("spark.sql.maxMetadataStringLength", "1000")

    def explain(name, mode="simple"):
        discover_queries()[name](spark, sample_dir).explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", SINGLE_PASS_QUERIES)
def test_usage_is_scanned_and_parsed_once_within_the_jvm(plan_of, name):
    plan = plan_of(name, "formatted")
    assert plan.count("usage_records.parquet") == 1
    assert plan.count("regexp_replace(usage_event_date_time") == 1
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_events_are_partially_aggregated_before_single_shuffle(plan_of):
    plan = plan_of("weekly_usage_totals")
    assert re.findall(
        r"Exchange hashpartitioning|partial_sum|BroadcastHashJoin", plan
    ) == [
        "Exchange hashpartitioning",
        "partial_sum",
        "BroadcastHashJoin",
    ]


def test_scan_prunes_unused_columns(plan_of):
    assert "ReadSchema: struct<msisdn:string,usage_event_date_time:string>" in plan_of(
        "approx_heavy_phones"
    )


def test_views_do_not_shuffle_events_by_type(plan_of, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert "hashpartitioning(type_id" not in plan_of("gold_views")


def test_foreign_key_checks_scan_usage_once(plan_of, monkeypatch):
    monkeypatch.setattr(
        "tollbook.quality.checks.materialize",
        lambda df: df.explain() or materialize(df),
    )
    assert plan_of("check_foreign_key").count("usage_records.parquet") == 1


def test_top_ten_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan_of("top_subscribers"))


def test_rolling_windows_use_all_shuffle_partitions(spark, awkward_dir):
    windows = discover_queries()["rolling_seven_day_qualifiers"](spark, awkward_dir)
    assert windows.rdd.getNumPartitions() == shuffle_partitions(spark)
