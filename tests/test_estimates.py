"""Tests comparing approximate queries and samples with exact results."""

import math
from collections import defaultdict

import pytest

from tests.comparing import assert_same_rows, run_sql
from tollbook.campaign.audiences import assign_control_group
from tollbook.campaign.queries import campaign_control_sample
from tollbook.estimates import queries, reach
from tollbook.estimates.distributions import find_heavy_hitters
from tollbook.operators.joins import BROADCAST_LIMIT_SETTING
from tollbook.subscribers.queries import approx_similar_names


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir, sql):
    views = {
        "events": "clean_usage",
        "masters": "subscriber_dimension",
        "totals": "subscriber_weeks",
    }
    return [tuple(row.values()) for row in run_sql(data_dir, sql, **views).to_pylist()]


def about(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_approx_active_subscribers_within_tolerance(spark, data_dir):
    expected = run_exact_query(
        data_dir,
        """SELECT ['week_region', 'week', 'region', 'total'][grouping(week_end_date, region) + 1],
                  week_end_date, region, count(*), count(DISTINCT cell_phone_number)
           FROM events JOIN masters USING (cell_phone_number)
           WHERE event_time IS NOT NULL GROUP BY CUBE (week_end_date, region)""",
    )
    estimated = {
        row[:3]: row[3:]
        for row in queries.approx_active_subscribers(spark, data_dir).collect()
    }
    assert estimated == {row[:3]: (row[3], about(row[4])) for row in expected}


def test_approx_rolling_reach_within_tolerance(spark, data_dir):
    expected = run_exact_query(
        data_dir,
        """WITH seen AS (SELECT event_time::DATE AS seen_on, cell_phone_number AS phone FROM events)
           SELECT last_day, count(*) FILTER (seen_on = last_day), count(DISTINCT phone) FILTER (seen_on = last_day),
                  count(DISTINCT phone) FILTER (seen_on > last_day - 7), count(DISTINCT phone)
           FROM (SELECT DISTINCT seen_on AS last_day FROM seen) JOIN seen ON seen_on BETWEEN last_day - 27 AND last_day
           GROUP BY last_day""",
    )
    estimated = {
        row[0]: row[1:]
        for row in queries.approx_rolling_reach(spark, data_dir).collect()
    }
    assert estimated == {
        day: (event_count, *map(about, phone_counts))
        for day, event_count, *phone_counts in expected
    }


def test_distinct_counts_ignore_duplicates_and_row_order(spark, as_on_a_cluster):
    events_df = spark.range(60_000, numPartitions=1).selectExpr(
        "string(id % 19997) AS cell_phone_number",
        "date_add(DATE'2025-01-04', int(id DIV 15000)) AS event_date",
        "next_day(event_date - 1, 'SUN') AS week_end_date",
    )
    dimension_df = spark.range(20_000).selectExpr(
        "string(id) AS cell_phone_number", "string(id % 2) AS region"
    )
    duplicated_df = events_df.union(events_df).repartition(5)

    def collect_estimates(df):
        results = (
            reach.estimate_rolling_reach(reach.build_daily_sketches(df)),
            reach.active_subscribers(df, dimension_df),
        )
        return [set(result.drop("event_count").collect()) for result in results]

    assert collect_estimates(duplicated_df) == collect_estimates(events_df)


def test_revenue_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    totals_by_week = dict(
        run_exact_query(
            data_dir,
            "SELECT week_end_date, list(total_revenue) FROM totals GROUP BY ALL",
        )
    )
    rows = queries.approx_revenue_percentiles(spark, data_dir).collect()
    assert len(rows) == 6 * len(totals_by_week)
    for week, percentile, subscriber_count, revenue in rows:
        totals = totals_by_week[week]
        assert subscriber_count == len(totals) and revenue in totals
        assert 100 * sum(total < revenue for total in totals) <= (
            percentile + 0.5
        ) * len(totals)
        assert 100 * sum(total <= revenue for total in totals) >= (
            percentile - 0.5
        ) * len(totals)


def test_heavy_hitters_within_error_bounds(spark, data_dir):
    exact_counts = run_exact_query(
        data_dir,
        """SELECT week_end_date, cell_phone_number, count(*), (sum(count(*)) OVER (PARTITION BY week_end_date))::INT
           FROM events WHERE event_time IS NOT NULL GROUP BY week_end_date, cell_phone_number""",
    )
    heavy_hitters = {
        row[:2]: row[2:]
        for row in queries.approx_heavy_phones(spark, data_dir).collect()
    }
    for week, phone, event_count, week_event_count in exact_counts:
        if (week, phone) in heavy_hitters:
            assert event_count >= 0.001 * week_event_count
            assert heavy_hitters[week, phone] == (
                week_event_count,
                pytest.approx(event_count, abs=0.001 * week_event_count),
            )
        else:
            assert event_count < 0.002 * week_event_count


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    phone_expr = "CASE WHEN id % 500 = 0 THEN '' WHEN id % 1002 = 1 THEN 'light' ELSE string(id) END"
    events_df = spark.range(500_000).selectExpr(
        "DATE'2025-01-05' AS week_end_date", f"{phone_expr} AS cell_phone_number"
    )
    assert [row[1:] for row in find_heavy_hitters(events_df).collect()] == [
        ("", 500_000, pytest.approx(1000, abs=250))
    ]


@pytest.mark.parametrize("broadcast_limit", ["0", "1000000"])
def test_approx_unknown_phones_within_tolerance(
    spark, data_dir, configure, broadcast_limit
):
    configure(BROADCAST_LIMIT_SETTING, broadcast_limit)
    expected = run_exact_query(
        data_dir,
        """SELECT cell_phone_number, count(*), sum(usage_event_revenue)
           FROM events ANTI JOIN masters USING (cell_phone_number) GROUP BY ALL""",
    )
    actual = set(queries.approx_unknown_phones(spark, data_dir).collect())
    assert actual <= set(expected)
    assert len(actual) == pytest.approx(len(expected), rel=0.02, abs=2)


def test_control_group_is_unbiased_ten_percent_sample_per_stratum(spark, large_dir):
    strata = defaultdict(list)
    for row in (
        campaign_control_sample(spark, large_dir)
        .orderBy("total_revenue", "cell_phone_number")
        .collect()
    ):
        strata[row.reporting_date, row.region].append(row)
    in_upper_half = []
    for rows in strata.values():
        assert {row.stratum_size for row in rows} == {len(rows)}
        assert sum(row.is_control for row in rows) == math.ceil(len(rows) / 10)
        if len(rows) >= 20:
            in_upper_half += [
                2 * rank >= len(rows) for rank, row in enumerate(rows) if row.is_control
            ]
    assert sum(in_upper_half) / len(in_upper_half) == pytest.approx(0.5, abs=0.04)


def test_control_group_depends_on_seed_not_row_order(awkward, as_on_a_cluster):
    assigned_df = assign_control_group(awkward.fact)
    assert_same_rows(
        assign_control_group(awkward.fact.repartition(3, "total_revenue")), assigned_df
    )
    assert set(assign_control_group(awkward.fact, seed=1).collect()) != set(
        assigned_df.collect()
    )
