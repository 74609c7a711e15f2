"""Tests that sketch-based approximations stay within their documented error bounds."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from patronlens import plans
from patronlens.definitions import prepend_definitions
from patronlens.operators.quantiles import approximate_quantiles
from tests.support import assert_matches_sql, collect_rows, fetch_sql_rows


@pytest.fixture(params=["sample_data", "awkward_data", "empty_data"])
def folder(request):
    return request.getfixturevalue(request.param)


def is_near_rank(cutoff, values, probability):
    values, tolerance = np.array(values), 0.001 * len(values) + 1
    return (
        (values < cutoff).sum() - tolerance
        <= probability * len(values)
        <= (values <= cutoff).sum() + tolerance
    )


def test_approx_quantiles_of_large_groups_use_per_group_probability(spark):
    df = spark.range(200_000).selectExpr("id % 2 AS half", "id * 7919 % 200000 AS x")
    probability = expr("if(half = 0, 0.12345, 0.98765)")
    actual = dict(
        collect_rows(approximate_quantiles(df, ["x"], {"own": probability}, ["half"]))
    )
    assert is_near_rank(actual[0], range(0, 200_000, 2), 0.12345)
    assert is_near_rank(actual[1], range(1, 200_000, 2), 0.98765)


def test_approx_thresholds_are_within_rank_error(spark, folder):
    thresholds = collect_rows(plans.approx_rfm_thresholds(spark, folder))
    assert len(thresholds) == 3
    for metric, customer_count, low, high in thresholds:
        values = [
            value
            for (value,) in fetch_sql_rows(folder, f"SELECT {metric} FROM rfm_metrics")
        ]
        assert customer_count == len(values)
        if values:
            assert is_near_rank(low, values, 0.25) and is_near_rank(high, values, 0.75)
        else:
            assert (low, high) == (None, None)


def test_approx_tiers_differ_only_for_borderline_customers(spark, folder):
    approx_df = plans.approx_tenant_tiers(spark, folder)
    exact_rows = fetch_sql_rows(
        folder, f"SELECT {', '.join(approx_df.columns)} FROM tenant_customers"
    )
    expected = {row[:2]: row[2:] for row in exact_rows}
    actual = {row[:2]: row[2:] for row in collect_rows(approx_df)}
    assert {key: row[:3] for key, row in actual.items()} == {
        key: row[:3] for key, row in expected.items()
    }
    for tenant in {tenant for tenant, _ in actual}:
        for metric_idx in range(3):
            tenant_rows = {key: row for key, row in actual.items() if key[0] == tenant}
            differing_values = {
                row[metric_idx]
                for key, row in tenant_rows.items()
                if row[3 + metric_idx] != expected[key][3 + metric_idx]
            }
            assert len(differing_values) <= 2


def test_approx_active_members_are_within_tolerance(spark, folder):
    counts_query = """
        SELECT date_trunc('month', event_date)::DATE AS month, coalesce(event_name, 'ALL'), count(*),
            count(DISTINCT profile_id)
        FROM member_events GROUP BY month, ROLLUP (event_name)
    """
    expected = {
        row[:3]: pytest.approx(row[3], rel=0.05, abs=2)
        for row in fetch_sql_rows(folder, counts_query)
    }
    assert {
        row[:3]: row[3]
        for row in collect_rows(plans.approx_active_members(spark, folder))
    } == expected


def test_heavy_hitter_profiles_match_exact_counts(spark, folder):
    heavy_hitters_query = """
        SELECT source_table, profile_id, sum(count(*)) OVER (PARTITION BY source_table)::BIGINT AS table_rows,
            count(*) AS estimated_rows
        FROM (
            SELECT source_table, profile_id FROM named_actions
            UNION ALL SELECT 'shop_orders', profile_id FROM shop_orders
        )
        WHERE profile_id IS NOT NULL
        GROUP BY source_table, profile_id
        QUALIFY estimated_rows > 0.005 * table_rows
    """
    assert_matches_sql(
        plans.approx_heavy_profiles(spark, folder),
        folder,
        prepend_definitions(heavy_hitters_query),
    )
