"""Test models against holdout labels, simulated effects and brute-force references, and check for data leakage."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, expr

from tests.comparing import assert_same_rows, run_sql
from tests.feeds import write_feeds
from tollbook.campaign.queries import time_to_first_reward
from tollbook.learning import forecast, matching, outliers, propensity, queries
from tollbook.learning.abuse import compute_abuse_scores
from tollbook.learning.classifier import (
    MODEL_QUALITY,
    evaluate_probabilities,
    record_model_metrics,
)
from tollbook.learning.segments import segment_subscribers
from tollbook.learning.uplift import estimate_reward_uplift
from tollbook.rules import CAMPAIGN_SUNDAYS
from tollbook.schemas import USAGE_FIELDS
from tollbook.usage.cleaning import clean_events, label_events, filter_dated_events


def area_under_roc(scored, score_col, label_col):
    pdf = scored.toArrow().to_pandas()
    positives = pdf[label_col].sum()
    ranks = pdf[score_col].rank()
    return (ranks[pdf[label_col]].sum() - positives * (positives + 1) / 2) / (
        positives * (len(pdf) - positives)
    )


def test_qualification_model_meets_auc_and_calibration_thresholds(spark, sample_dir):
    scored = queries.predict_qualification(spark, sample_dir)
    expected = run_sql(
        sample_dir,
        """SELECT cell_phone_number, coalesce(total_revenue >= 30, false) AS qualified
           FROM masters LEFT JOIN (FROM totals WHERE week_end_date = '2025-02-02') USING (cell_phone_number)""",
        masters="subscriber_dimension",
        totals="weekly_usage_totals",
    )
    assert_same_rows(scored.drop("probability"), expected)
    assert area_under_roc(scored, "probability", "qualified") > 0.8
    assert abs(scored.selectExpr("avg(probability - int(qualified))").first()[0]) < 0.06


def test_churn_model_meets_auc_threshold(spark, sample_dir):
    scored = queries.predict_churn(spark, sample_dir)
    expected = run_sql(
        sample_dir,
        """SELECT cell_phone_number,
                  count(*) FILTER (event_time::DATE BETWEEN '2024-12-23' AND '2025-01-12') AS recent_events,
                  count(*) FILTER (event_time::DATE BETWEEN '2025-01-13' AND '2025-02-02') = 0 AS churned
           FROM events JOIN masters USING (cell_phone_number) GROUP BY ALL HAVING recent_events > 0""",
        masters="subscriber_dimension",
        events="clean_usage",
    )
    assert_same_rows(scored.drop("churn_risk"), expected)
    assert area_under_roc(scored, "churn_risk", "churned") > 0.72


@pytest.mark.parametrize(
    ("model", "sunday", "first_unseen_day", "outcome"),
    [
        (
            propensity.qualification_probabilities,
            date(2025, 2, 2),
            date(2025, 1, 27),
            "qualified",
        ),
        (propensity.churn_risks, date(2025, 1, 12), date(2025, 1, 13), "churned"),
    ],
)
def test_future_events_do_not_leak_into_scores(
    awkward, model, sunday, first_unseen_day, outcome
):
    events = awkward.dated_labelled_events
    scores_at_cutoff = model(
        events.where(col("event_date") < first_unseen_day), awkward.dimension, sunday
    )
    assert_same_rows(
        scores_at_cutoff.drop(outcome),
        model(events, awkward.dimension, sunday).drop(outcome),
    )


def test_model_metrics_are_computed_and_stored(spark, warehouse):
    scored = spark.createDataFrame(
        [(0.9, True), (0.6, False), (0.4, True), (0.1, False)], "p DOUBLE, y BOOLEAN"
    )
    record_model_metrics(warehouse, "trial", evaluate_probabilities(scored, "p", "y"))
    assert dict(warehouse.read(MODEL_QUALITY).drop("model").collect()) == pytest.approx(
        {
            "rows": 4,
            "positive_share": 0.5,
            "mean_probability": 0.5,
            "brier_score": 0.185,
            "area_under_roc": 0.75,
        }
    )


def test_record_matching_meets_auc_threshold_on_test_split(spark, sample_dir):
    scored = queries.learned_record_matching(spark, sample_dir)
    expected = run_sql(
        sample_dir,
        """SELECT review_id, CASE WHEN same_person IS NULL OR reviewed_on IS NULL THEN 'pending'
                                  WHEN reviewed_on < '2025-02-01' THEN 'train' ELSE 'test' END AS split, same_person
           FROM match_reviews
           JOIN records l ON l.source_system_name = left_source AND l.uniqueid = left_uniqueid
           JOIN records r ON r.source_system_name = right_source AND r.uniqueid = right_uniqueid""",
        records="raw_subscribers",
    )
    assert_same_rows(scored.drop("match_probability"), expected)
    assert (
        area_under_roc(
            scored.where("split = 'test'"), "match_probability", "same_person"
        )
        > 0.9
    )


def test_record_matching_is_symmetric_and_ignores_test_labels(awkward):
    def predict_probabilities(reviews):
        features = matching.compare_reviewed_records(reviews, awkward.subscribers)
        scored = matching.score_reviews(features, queries.TEST_SPLIT_DATE)
        return dict(scored.select("review_id", "match_probability").collect())

    reviews = awkward.feeds.read("match_reviews")
    swapped = reviews.withColumns(
        {
            f"{side}_{suffix}": col(f"{other_side}_{suffix}")
            for side, other_side in (("left", "right"), ("right", "left"))
            for suffix in ("source", "uniqueid")
        }
    )
    relabelled = swapped.withColumn(
        "same_person", expr("same_person != (reviewed_on >= '2025-02-01')")
    )
    expected = predict_probabilities(reviews)
    assert predict_probabilities(relabelled) == expected
    assert all(0 <= probability <= 1 for probability in expected.values())


def test_segments_form_compact_clusters(spark, sample_dir):
    pdf = queries.usage_segments(spark, sample_dir).toArrow().to_pandas()
    features = pdf[["call_share", "sms_share", "qualifying_share"]]
    centroids = features.groupby(pdf.segment).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == pdf.segment).mean() >= 0.97
    assert (
        distances[np.arange(len(pdf)), pdf.segment].sum()
        <= 0.4 * ((features - features.mean()) ** 2).to_numpy().sum()
    )


def test_segment_features_match_reference_sql(spark, awkward_dir):
    expected = run_sql(
        awkward_dir,
        """SELECT cell_phone_number, sum(total_call_count) / sum(event_count) AS call_share,
                  sum(total_sms_count) / sum(event_count) AS sms_share,
                  avg((total_revenue >= 30)::INT) AS qualifying_share
           FROM totals GROUP BY ALL""",
        totals="subscriber_weeks",
    )
    assert_same_rows(
        queries.usage_segments(spark, awkward_dir).drop("segment"), expected
    )


def test_segmentation_handles_fewer_distinct_points_than_clusters(spark):
    weekly_totals = spark.range(3).selectExpr(
        "string(id) AS cell_phone_number",
        "2 AS event_count",
        "5 AS total_revenue",
        "1 AS total_call_count",
        "0 AS total_sms_count",
    )
    assert {row.segment for row in segment_subscribers(weekly_totals).collect()} == {0}


def test_forecast_error_is_at_most_ten_percent_above_baseline(spark, large_dir):
    forecasts = queries.forecast_region_revenue(spark, large_dir)
    expected = run_sql(
        large_dir,
        """SELECT region,
                  sum(if(reporting_date BETWEEN '2025-01-05' AND '2025-01-26', total_revenue, 0)) / 4
                      AS baseline_revenue,
                  sum(if(reporting_date = '2025-02-02', total_revenue, 0))::DECIMAL(20,2) AS actual_revenue
           FROM fact GROUP BY region HAVING min(reporting_date) < '2025-02-02'""",
        fact="qualifying_weeks",
    )
    assert_same_rows(forecasts.drop("forecast_revenue"), expected)
    metrics = forecast.evaluate_forecasts(forecasts)
    assert metrics["forecast_error"] <= 1.1 * metrics["baseline_error"]


def test_target_week_does_not_leak_into_forecast(awkward):
    target_week = CAMPAIGN_SUNDAYS[-1]
    without_target = forecast.forecast_revenue_by_region(
        awkward.fact.where(col("reporting_date") < target_week), target_week
    )
    with_target = forecast.forecast_revenue_by_region(awkward.fact, target_week)
    assert_same_rows(
        without_target.drop("actual_revenue"), with_target.drop("actual_revenue")
    )
    assert all(
        0 <= row.forecast_revenue < float("inf") for row in without_target.collect()
    )


def test_every_defaulted_record_gets_one_finite_estimate(spark, awkward_dir):
    estimates = queries.estimate_lost_revenue(spark, awkward_dir)
    expected = run_sql(
        awkward_dir,
        """SELECT DISTINCT record_id, cell_phone_number, usage_event_type_id, comma_revenue
           FROM events WHERE revenue_defaulted""",
        events="typed_usage",
    )
    assert_same_rows(estimates.drop("estimated_revenue"), expected)
    assert all(abs(row.estimated_revenue) < 1000 for row in estimates.collect())


def reference_trim_outliers(amounts):
    inliers, passes = amounts, 0
    while True:
        mean = sum(map(Fraction, inliers)) / len(inliers)
        variance = sum((Fraction(amount) - mean) ** 2 for amount in inliers) / len(
            inliers
        )
        next_inliers = [
            amount
            for amount in inliers
            if (Fraction(amount) - mean) ** 2 <= 16 * variance
        ]
        if next_inliers == inliers:
            break
        inliers, passes = next_inliers, passes + 1
    return (
        passes,
        len(inliers),
        len(amounts) - len(inliers),
        min(inliers),
        max(inliers),
        sum(inliers),
        sum(amounts) - sum(inliers),
    )


def test_charge_at_exactly_four_standard_deviations_is_not_an_outlier(spark):
    large_negative = Decimal("-99999999999999.9998")
    epsilon = Decimal("0.0001")
    amounts = {
        1: [large_negative] * 16 + [large_negative - epsilon],
        2: [large_negative] * 17 + [large_negative - epsilon],
        3: [epsilon] * 16 + [-large_negative],
    }
    events = spark.createDataFrame(
        [
            (type_id, amount, False)
            for type_id, charges in amounts.items()
            for amount in charges
        ],
        "usage_event_type_id INT, usage_event_revenue DECIMAL(18,4), revenue_defaulted BOOLEAN",
    )
    assert {
        row[0]: row.outlier_events
        for row in outliers.compute_normal_ranges(events).collect()
    } == {1: 0, 2: 1, 3: 0}


def test_outlier_bounds_separate_amounts_with_same_leading_digits(spark):
    clustered_amounts = [
        Decimal(5000) + Decimal(int(units)) / 10_000
        for units in np.random.default_rng(1).pareto(1, 300) * 100
    ]
    amounts = {1: clustered_amounts, 2: [-amount for amount in clustered_amounts]}
    events = spark.createDataFrame(
        [
            (type_id, amount, False)
            for type_id, charges in amounts.items()
            for amount in charges
        ],
        "usage_event_type_id INT, usage_event_revenue DECIMAL(18,4), revenue_defaulted BOOLEAN",
    )
    normal_ranges = {
        row[0]: row[1:] for row in outliers.compute_normal_ranges(events).collect()
    }
    assert normal_ranges == {
        type_id: reference_trim_outliers(charges)
        for type_id, charges in amounts.items()
    }


def test_simulated_bot_and_refund_abuse_score_highest(spark, awkward):
    normal_events = [
        (str(phone), "1", str(12 + phone % 40), f"0{day}/01/2025 12:00")
        for phone in range(200)
        for day in (6, 7, 8)
    ]
    bot_events = [
        ("200", "3", "0.50", f"07/01/2025 {slot // 6:02}:{slot % 6}0")
        for slot in range(144)
    ]
    refund_abuse_events = [
        ("201", "1", "30.10", "12/01/2025 22:00"),
        ("201", "1", "-30.00", "13/01/2025 08:00"),
    ]
    usage = spark.createDataFrame(
        normal_events + bot_events + refund_abuse_events, list(USAGE_FIELDS)
    )
    dimension = spark.range(202).selectExpr("string(id) AS cell_phone_number")
    scores = compute_abuse_scores(
        label_events(filter_dated_events(clean_events(usage)), awkward.lookup),
        dimension,
    )
    first, second, third, *rest = scores.orderBy(desc("abuse_score")).collect()
    assert (first.cell_phone_number, second.cell_phone_number, len(rest)) == (
        "200",
        "201",
        199,
    )
    assert (
        first.machine_score > first.gaming_score
        and second.gaming_score > 2 * third.abuse_score
    )


def test_every_qualifying_week_gets_a_finite_abuse_score(spark, awkward, awkward_dir):
    scores = queries.campaign_abuse_scores(spark, awkward_dir).where(
        "abuse_score BETWEEN 0 AND 100"
    )
    weeks = awkward.qualifying_weeks.withColumnRenamed(
        "cell_phone_number_fk", "cell_phone_number"
    )
    assert_same_rows(scores.select(weeks.columns[:3]), weeks.select(weeks.columns[:3]))


def test_uplift_and_reward_curve_are_invariant_to_two_year_date_shift(spark, tmp_path):
    def run_queries(start):
        amounts = np.random.default_rng(1).integers(15, 45, size=(40, 9))
        subscribers = [
            (n, str(n), "a", "b", "Port", f"{start + timedelta(n):%d %m %Y}", start)
            for n in range(40)
        ]
        events = [
            (n, start + timedelta(7 * week + n % 7), amount)
            for (n, week), amount in np.ndenumerate(amounts)
        ]
        usage = [
            (0, str(n), f"{day:%Y-%m-%d}", "1", str(amount), "f", day + timedelta(1))
            for n, day, amount in events
        ]
        clock_fault_event = (1, "1", "01/01/1970", "1", "30", "f", start)
        (folder := tmp_path / str(start.year)).mkdir()
        data_dir = write_feeds(
            folder, subscribers_c=subscribers, usage_records=[*usage, clock_fault_event]
        )
        return [
            query(spark, data_dir).toArrow()
            for query in (queries.campaign_uplift, time_to_first_reward)
        ]

    start = datetime(2024, 11, 4)
    for original, shifted in zip(
        run_queries(start), run_queries(start + timedelta(weeks=104)), strict=True
    ):
        assert original.num_rows > 1 and original.columns[-1].null_count == 0
        assert_same_rows(shifted, original)


def test_thirty_week_old_revenue_affects_forecast_and_propensity_score(spark):
    target_week = date(2025, 2, 2)

    def build_history(oldest_revenue):
        return spark.range(40 * 30, numPartitions=1).selectExpr(
            "string(id % 40) AS cell_phone_number",
            f"date_sub(DATE'{target_week}', int(id DIV 40 + 1) * 7) AS week_end_date",
            "week_end_date AS event_date",
            f"decimal(if(id = 40 * 29, {oldest_revenue}, id % 40 + pmod(hash(id), 25))) AS usage_event_revenue",
        )

    def predict(events):
        fact = events.selectExpr(
            "'Port' region",
            "week_end_date reporting_date",
            "usage_event_revenue total_revenue",
        )
        dimension = spark.range(40).selectExpr(
            "string(id) AS cell_phone_number", "date(NULL) AS sim_activation_date"
        )
        scores = propensity.qualification_probabilities(events, dimension, target_week)
        return (
            forecast.forecast_revenue_by_region(fact, target_week).first()[1],
            scores.where("cell_phone_number = '0'").first()[1],
        )

    for low, high in zip(
        predict(build_history(0)), predict(build_history(60)), strict=True
    ):
        assert low != pytest.approx(high, rel=1e-5, abs=0)


def test_uplift_recovers_simulated_effect_without_false_positives(spark):
    # Baseline spend is a confounder: it raises revenue in every week. The reward only has an effect in Port.
    subscribers = spark.range(20_000).selectExpr(
        "string(id) AS cell_phone_number",
        "if(id % 2 = 0, 'Port', NULL) AS region",
        "15 + 30 * rand(1) AS habit",
    )
    weekly_totals = subscribers.selectExpr(
        "cell_phone_number",
        "region",
        """stack(3,
            DATE'2025-01-05', habit + 3 * randn(2),
            DATE'2025-01-12', habit,
            DATE'2025-01-19', 1.5 * habit + 3 * randn(3) + if(region = 'Port' AND habit >= 30, 6, 0)
        ) AS (week_end_date, total_revenue)""",
    )
    uplifts = {
        row[:2]: row
        for row in estimate_reward_uplift(
            weekly_totals, date(2025, 1, 5), date(2025, 1, 19)
        ).collect()
    }
    for group, true_uplift in {
        ("region", "Port"): 6,
        ("region", None): 0,
        ("total", None): 3,
    }.items():
        assert uplifts[group].uplift_per_reward == pytest.approx(true_uplift, abs=0.6)
        assert 0.1 < uplifts[group].standard_error < 0.3
