"""Evaluate models against held-out outcomes and on inputs too small to train on."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from furrowlake.models import churn, propensity, recommendations
from furrowlake.models.sales_forecast import (
    ACTUAL_ORDERS_SQL,
    FIRST_FORECAST_DAY,
    daily_sales_forecast,
    forecast_orders,
)
from furrowlake.models.segments import (
    FEATURE_COLUMNS,
    customer_segments,
    segment_customers,
)
from furrowlake.models.sensor_faults import (
    classify_probe_health,
    sensor_fault_detection,
)
from furrowlake.session import create_small_dataframe
from furrowlake.silver.events import EVENT_SCHEMA, read_exported_events
from furrowlake.silver.sensors import READING_SCHEMA
from furrowlake.silver.weather import FORECAST_SCHEMA
from tests.brute_force import area_under_roc
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    collect_rows,
    run_sql,
    sample_data_dir,
)


@pytest.fixture
def large_data():
    return sample_data_dir("sf0.1")


def make_view_events(spark, *pairs):
    rows = [
        (None, at("2026-03-01"), customer, customer, "view_product", product, None)
        for customer, product in pairs
    ]
    return create_small_dataframe(spark, rows, EVENT_SCHEMA)


def test_purchase_propensity(spark, large_data):
    scored_df = propensity.purchase_propensity(spark, large_data)
    assert_matches_sql(
        scored_df.drop("score"), propensity.SESSION_OUTCOMES_SQL, large_data
    )
    assert (
        area_under_roc(
            *zip(*collect_rows(scored_df.select("purchased", "score")), strict=True)
        )
        >= 0.65
    )


def test_churn(spark, large_data):
    scored_df = churn.customer_churn_model(spark, large_data)
    assert_matches_sql(scored_df.drop("score"), churn.CHURN_OUTCOMES_SQL, large_data)
    assert (
        area_under_roc(
            *zip(*collect_rows(scored_df.select("churned", "score")), strict=True)
        )
        >= 0.72
    )


@pytest.mark.parametrize(
    ("score", "cutoff", "now"),
    [
        (churn.score_customers, churn.CUTOFF_DAY, "2026-03-23"),
        (propensity.score_sessions, propensity.TRAINING_CUTOFF, "2026-03-20 12:00"),
    ],
)
def test_scores_do_not_leak_future_data(spark, rough_data, score, cutoff, now):
    events_df = read_exported_events(spark, rough_data)
    full_scores, as_of_scores = (
        {row[0]: row[-1] for row in collect_rows(score(input_df, cutoff))}
        for input_df in (events_df, events_df.where(col("event_ts") < at(now)))
    )
    assert as_of_scores and as_of_scores == pytest.approx(
        {key: full_scores[key] for key in as_of_scores}
    )


def test_segments_have_low_within_cluster_variance(spark, large_data):
    customers = customer_segments(spark, large_data).toArrow().to_pandas()
    log_features = np.log1p(customers[list(FEATURE_COLUMNS)].to_numpy(float))
    labels = customers["segment"].to_numpy()
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.25 * (points**2).sum()


def test_recommendations_are_unseen_and_beat_popularity_baseline(spark, large_data):
    seen = defaultdict(set)
    holdout = defaultdict(set)
    recs_by_customer = defaultdict(list)
    for customer, product, is_training in collect_rows(
        run_sql(recommendations.SEEN_PRODUCTS_SQL, large_data)
    ):
        (seen if is_training else holdout)[customer].add(product)
    for customer, *rec in sorted(
        collect_rows(recommendations.product_recommendations(spark, large_data))
    ):
        recs_by_customer[customer].append(rec)
    customer_counts = Counter(
        product for products in seen.values() for product in products
    )
    popular = sorted(
        customer_counts, key=lambda product: (-customer_counts[product], product)
    )

    assert recs_by_customer.keys() == seen.keys()
    hits = baseline_hits = 0
    for customer, rec in recs_by_customer.items():
        ranks, products, scores = zip(*rec, strict=True)
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert len(set(products) - seen[customer]) == 10
        hits += not holdout[customer].isdisjoint(products)
        baseline_hits += not holdout[customer].isdisjoint(
            [item for item in popular if item not in seen[customer]][:10]
        )
    assert hits > baseline_hits


def test_recommendation_scores_match_brute_force(spark, slicing):
    rng = random.Random(2)
    transitions = defaultdict(Counter)
    seen = defaultdict(set)
    for _ in range(400):
        seen[f"C{rng.randrange(100)}"].add(f"P{int(rng.expovariate(0.1))}")
    for left, right in (
        pair for products in seen.values() for pair in pairwise(sorted(products))
    ):
        transitions[left][right] += 1
        transitions[right][left] += 1
    events_df = make_view_events(
        spark, *((customer, product) for customer in seen for product in seen[customer])
    )
    for customer, rank, _, score in collect_rows(
        recommendations.recommend(events_df, at("2026-04-01"), count=2)
    ):
        affinities = [
            max(
                transitions[source][candidate] / (transitions[source].total() + 20)
                for source in seen[customer]
            )
            for candidate in set().union(*seen.values()) - seen[customer]
        ]
        assert max(score, 1) == pytest.approx(
            1 + math.log(2) * sorted(affinities)[-rank]
        )


def test_oldest_week_affects_forecast(spark):
    def forecast_total(oldest_week_daily_orders):
        weeks = [*range(20)] * 5 + [20] * oldest_week_daily_orders
        orders = [
            ("app", at("2026-03-30") + timedelta(days=day - 7 * week))
            for week in weeks
            for day in range(7)
        ]
        forecast_df = forecast_orders(
            create_small_dataframe(
                spark, orders, "sales_channel string, placed_at timestamp"
            ),
            FIRST_FORECAST_DAY,
        )
        return forecast_df.agg(F.sum("forecast_orders")).first()[0]

    assert forecast_total(1) > forecast_total(5) == pytest.approx(70)


def test_segmentation_logs_non_convergence(spark, caplog):
    customers_df = (
        spark.range(200)
        .selectExpr("id", "id % 7", "id % 31", "id")
        .toDF("customer_id", *FEATURE_COLUMNS)
    )
    segment_customers(customers_df, max_iterations=1)
    assert "had not settled" in caplog.text


def test_sales_forecast(spark, large_data):
    forecast_df = daily_sales_forecast(spark, large_data)
    assert_matches_sql(
        forecast_df.where("actual_orders > 0").drop("forecast_orders"),
        ACTUAL_ORDERS_SQL,
        large_data,
    )
    rows = collect_rows(forecast_df.select("actual_orders", "forecast_orders"))
    assert sum(abs(actual - predicted) for actual, predicted in rows) <= 0.22 * sum(
        actual for actual, _ in rows
    )


def test_detects_injected_probe_faults(spark):
    rng = random.Random(3)
    readings = []
    forecasts = []
    for probe in [
        "stuck",
        "drifting",
        "spiky",
        "unforecast",
        *(f"sound {index}" for index in range(20)),
    ]:
        for hour in range(240):
            timestamp = at("2026-01-01") + timedelta(hours=hour)
            # All probes share a warming trend, which must not be classified as drift.
            ambient_temp = 5 * math.sin(hour / 24 * math.tau) + hour / 30
            temperature = (
                ambient_temp
                + rng.gauss(0, 0.5)
                + (hour / 40 if probe == "drifting" else 0)
            )
            humidity = (
                55.0
                if probe == "stuck" and hour > 100
                else 70 - ambient_temp + rng.gauss(0, 2)
            )
            ph = 13.0 if probe == "spiky" and hour > 237 else rng.gauss(7, 0.1)
            readings.append(
                (hour, probe, probe, None, timestamp, temperature, humidity, ph)
            )
            forecasts.append(
                (
                    None if probe == "unforecast" else probe,
                    timestamp,
                    timestamp,
                    ambient_temp,
                    None,
                )
            )
    health_df = classify_probe_health(
        create_small_dataframe(spark, readings, READING_SCHEMA),
        create_small_dataframe(spark, forecasts, FORECAST_SCHEMA),
    )
    faults_df = health_df.where("verdict <> 'normal'").select(
        "sensor_id", "measure", "verdict"
    )
    untested = [
        ("unforecast", measure, "undetermined")
        for measure in ("temperature", "humidity")
    ]
    assert_rows_equal(
        faults_df,
        [
            ("stuck", "humidity", "stuck"),
            ("drifting", "temperature", "drifting"),
            *untested,
        ],
    )


def test_detected_faults_match_later_calibration_results(spark, large_data):
    calibration_sql = """
    SELECT sensor_id, measure,
           bool_or(greatest(abs(shown_low - reference_low), abs(shown_high - reference_high)) > allowed_error)
    FROM probe_calibrations WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
    """
    fault_labels = {
        (probe, measure): is_faulty
        for probe, measure, is_faulty in collect_rows(
            run_sql(calibration_sql, large_data)
        )
    }
    flagged_df = sensor_fault_detection(spark, large_data).where(
        "verdict IN ('stuck', 'drifting')"
    )
    predicted_faults = (
        set(collect_rows(flagged_df.select("sensor_id", "measure")))
        & fault_labels.keys()
    )
    true_positives = sum(fault_labels[signal] for signal in predicted_faults)
    assert (
        true_positives
        >= 0.9 * max(len(predicted_faults), sum(fault_labels.values()))
        > 0
    )


def test_most_exported_probes_are_classified_as_normal(spark, large_data):
    verdicts = Counter(
        verdict
        for (verdict,) in collect_rows(
            sensor_fault_detection(spark, large_data).select("verdict")
        )
    )
    assert (
        verdicts["stuck"]
        and verdicts["drifting"]
        and verdicts["normal"] > 0.8 * verdicts.total()
    )


@pytest.mark.parametrize("size", [0, 1])
def test_models_handle_empty_and_single_row_input(spark, size):
    events_df = make_view_events(spark, ("C1", "P1")).limit(size)
    customers_df = create_small_dataframe(
        spark,
        [("C1", 1, Decimal(5), 0)] * size,
        "a string, b long, c decimal(22,2), d long",
    )
    orders_df = create_small_dataframe(
        spark,
        [("app", at("2026-04-01"))] * size,
        "sales_channel string, placed_at timestamp",
    )
    assert_rows_equal(
        churn.score_customers(events_df, churn.CUTOFF_DAY).select("score"),
        [(0.5,)] * size,
    )
    assert_rows_equal(
        propensity.score_sessions(events_df, at("2026-01-01")).select("score"),
        [(0.5,)] * size,
    )
    assert_rows_equal(
        recommendations.recommend(events_df, recommendations.TRAINED_UNTIL), []
    )
    assert_rows_equal(
        segment_customers(customers_df.toDF("customer_id", *FEATURE_COLUMNS)).select(
            "segment"
        ),
        [(0,)] * size,
    )
    assert (
        forecast_orders(orders_df, FIRST_FORECAST_DAY)
        .where("forecast_orders >= 0")
        .count()
        == 14 * size
    )


def test_recommends_all_unseen_products_when_fewer_than_requested(spark):
    recs_df = recommendations.recommend(
        make_view_events(spark, ("C1", "P1"), ("C2", "P1"), ("C2", "P2")),
        at("2026-04-01"),
    )
    assert_rows_equal(recs_df.drop("score"), [("C1", 1, "P2")])
