"""Validate the models against holdout outcomes and NumPy reference implementations."""

import numpy as np
import pytest

from patronlens import models
from tests.support import copy_tables_as_of, collect_rows, session_conf, fetch_sql_rows
from tests.warehouses import make_action, make_order, write_warehouse

ORDER_DAYS = ("2024-12-01", "2025-02-01", "2025-05-02")


def outcomes(data_dir, as_of, days):
    """Return customer IDs, order counts and revenue for the `days` days after a month-end snapshot."""
    query = f"""
        SELECT s.profile_id, count(price), coalesce(sum(price), 0)::DOUBLE
        FROM segment_backfill s
        LEFT JOIN orders_typed o ON o.profile_id = s.profile_id AND processed_at::DATE - as_of BETWEEN 1 AND {days}
        WHERE as_of = '{as_of}' GROUP BY 1
    """
    return np.array(sorted(fetch_sql_rows(data_dir, query))).T


def log_loss(labels, probabilities):
    return -np.mean(np.log(np.where(labels, probabilities, 1 - probabilities)))


def test_churn_model_beats_base_rate_without_data_leakage(spark, sample_data, tmp_path):
    customers, churned, probabilities = np.array(
        sorted(collect_rows(models.churn_model(spark, sample_data)))
    ).T
    expected_customers, future_orders, _ = outcomes(sample_data, "2025-05-31", 30)
    assert np.array_equal(customers, expected_customers) and np.array_equal(
        churned, future_orders == 0
    )
    base_rate = np.mean(outcomes(sample_data, "2025-04-30", 30)[1] == 0)
    assert log_loss(churned, probabilities) <= 0.9 * log_loss(churned, base_rate)

    as_of_rows = sorted(
        collect_rows(
            models.churn_model(
                spark, copy_tables_as_of(sample_data, "2025-05-31", tmp_path)
            )
        )
    )
    assert [row[2] for row in as_of_rows] == pytest.approx(probabilities, rel=1e-6)


def test_future_revenue_model_beats_mean_baseline_without_data_leakage(
    spark, sample_data, tmp_path
):
    customers, actual, predicted = np.array(
        sorted(collect_rows(models.future_revenue_model(spark, sample_data)))
    ).T
    expected_customers, _, future_revenue = outcomes(sample_data, "2025-03-31", 90)
    assert np.array_equal(customers, expected_customers) and actual == pytest.approx(
        future_revenue
    )
    training_mean = outcomes(sample_data, "2024-12-31", 90)[2].mean()
    assert (
        np.abs(predicted - actual).mean() <= 0.9 * np.abs(training_mean - actual).mean()
    )
    assert 0.5 <= predicted.sum() / actual.sum() <= 2

    as_of_rows = sorted(
        collect_rows(
            models.future_revenue_model(
                spark, copy_tables_as_of(sample_data, "2025-03-31", tmp_path)
            )
        )
    )
    assert [row[2] for row in as_of_rows] == pytest.approx(predicted, rel=1e-6)


@pytest.mark.parametrize(
    "orders",
    [
        [],
        [make_order(1, 1, "2024-01-01", "-5")],
        [
            make_order(1, 1, "2024-12-01"),
            make_order(2, 2, "2024-12-01"),
            make_order(3, 2, "2025-02-01"),
            make_order(4, 2, "2025-05-02"),
        ],
        [make_order(1, customer, day) for customer in range(40) for day in ORDER_DAYS],
        [
            make_order(1, customer, day)
            for customer in range(40)
            for day in ORDER_DAYS[: 1 + 2 * (customer % 2)]
        ],
    ],
    ids=[
        "no customers",
        "one outcome",
        "two customers alike",
        "many customers alike",
        "two clean halves",
    ],
)
def test_predictions_stay_in_range_with_degenerate_training_data(
    spark, tmp_path, orders
):
    source = write_warehouse(tmp_path, shop_orders=orders)
    customer_count = len({row["profile_id"] for row in orders})
    assert [
        0 < row[2] < 1 for row in collect_rows(models.churn_model(spark, source))
    ] == [True] * customer_count
    assert [
        0 <= row[2] < 1000
        for row in collect_rows(models.future_revenue_model(spark, source))
    ] == [True] * customer_count


def test_churn_model_fits_small_training_set(spark, tmp_path):
    orders = [
        make_order(1, customer, day)
        for customer in range(29)
        for day in ORDER_DAYS[: 1 + 2 * (customer % 2)]
    ]
    predictions = collect_rows(
        models.churn_model(spark, write_warehouse(tmp_path, shop_orders=orders))
    )
    assert all(
        probability < 0.2 if customer % 2 else probability > 0.8
        for customer, _, probability in predictions
    )


@pytest.mark.parametrize("tables", ["sample_data", "awkward_data"])
def test_learned_weights_match_closed_form_ridge_solution(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    event_scores = fetch_sql_rows(
        data_dir,
        """
        SELECT profile_id, event_name,
            CASE WHEN count(*) = 1 THEN 1.0 WHEN count(*) <= 3 THEN 1.2 WHEN count(*) <= 7 THEN 1.4
                WHEN count(*) <= 15 THEN 1.6 ELSE 1.7 END
            * sum(CASE WHEN age <= 3 THEN 1.5 WHEN age <= 14 THEN 1.2 WHEN age <= 30 THEN 1.0 ELSE 0.7 END)
        FROM (SELECT *, DATE '2025-05-31' - event_date AS age FROM member_events)
        WHERE age BETWEEN 0 AND 90 GROUP BY profile_id, event_name
        """,
    )
    buyers = fetch_sql_rows(
        data_dir,
        "SELECT profile_id FROM orders_typed WHERE strftime(processed_at, '%Y-%m') = '2025-06'",
    )
    members, event_names = (
        sorted({row[column] for row in event_scores}) for column in (0, 1)
    )
    features = np.hstack(
        [np.zeros((len(members), len(event_names))), np.ones((len(members), 1))]
    )
    for member, event_name, score in event_scores:
        features[members.index(member), event_names.index(event_name)] = score
    labels = np.array([(member,) in buyers for member in members])
    penalty = np.diag([0.01 * len(members)] * len(event_names) + [0])
    coefficients = np.linalg.solve(features.T @ features + penalty, features.T @ labels)
    expected = dict(zip([*event_names, "(intercept)"], coefficients, strict=True))
    assert dict(
        collect_rows(models.learned_event_weights(spark, data_dir))
    ) == pytest.approx(expected, rel=1e-8)


def test_learned_weights_handle_constant_features_and_empty_input(
    spark, empty_data, tmp_path
):
    source = write_warehouse(
        tmp_path,
        member_profiles=[{"id": 1}, {"id": 2}],
        post_assets=[make_action(1, 40), make_action(2, 40)],
        shop_orders=[make_order(1, 1, "2025-06-15")],
    )
    assert dict(collect_rows(models.learned_event_weights(spark, source))) == {
        "Creator post": 0.0,
        "(intercept)": 0.5,
    }
    assert collect_rows(models.learned_event_weights(spark, empty_data)) == []


def squared_centroid_distances(points, labels):
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


@pytest.mark.parametrize("tables", ["sample_data", "awkward_data"])
def test_rfm_clusters_are_compact_converged_and_deterministic(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    actual = sorted(collect_rows(models.rfm_clusters(spark, data_dir)))
    rule_based_segments = fetch_sql_rows(
        data_dir, "SELECT profile_id, macro_segment FROM macro_segments"
    )
    assert [row[:2] for row in actual] == sorted(rule_based_segments)
    metrics = sorted(
        fetch_sql_rows(
            data_dir,
            "SELECT profile_id, recency_days, frequency, total_revenue FROM rfm_metrics",
        )
    )
    log_rfm = np.log1p(np.array(metrics)[:, 1:].clip(0))
    points = (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0)
    labels = np.array([row[2] for row in actual])
    assert set(labels) == set(range(5))
    distances = squared_centroid_distances(points, labels)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95

    costs, rng = [], np.random.default_rng(0)
    for _ in range(40):
        trial_labels = (
            ((points[:, None] - rng.choice(points, 5)[None]) ** 2)
            .sum(axis=2)
            .argmin(axis=1)
        )
        for _ in range(30):
            trial_labels = squared_centroid_distances(points, trial_labels).argmin(
                axis=1
            )
        costs.append(squared_centroid_distances(points, trial_labels).min(axis=1).sum())
    assert distances[np.arange(len(points)), labels].sum() <= 1.05 * min(costs)

    with session_conf(
        spark,
        {"spark.sql.shuffle.partitions": "5", "spark.sql.adaptive.enabled": "false"},
    ):
        assert sorted(collect_rows(models.rfm_clusters(spark, data_dir))) == actual


@pytest.mark.parametrize(
    ("prices", "groups"),
    [
        ([], 0),
        (["7", "7", "7"], 1),
        (["1", "1", "9"], 2),
        (["100", "100.01", "100.02", "100.03", "1e9", "1e9"], 5),
    ],
)
def test_cluster_count_matches_distinct_point_count(spark, tmp_path, prices, groups):
    orders = [
        make_order(index, index, "2025-01-01", price)
        for index, price in enumerate(prices)
    ]
    actual = collect_rows(
        models.rfm_clusters(spark, write_warehouse(tmp_path, shop_orders=orders))
    )
    assert {row[2] for row in actual} == set(range(groups))
    assert len({(prices[row[0]], row[2]) for row in actual}) == groups
