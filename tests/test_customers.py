"""Tests for customer metrics and segmentation rules, using inputs small enough to verify by hand."""

from datetime import datetime
from itertools import product

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from patronlens import TenantSettings, plans
from patronlens.functions import rules
from patronlens.functions.scoring import LEVEL_RANGES
from patronlens.operators.frames import create_small_df
from patronlens.operators.segments import with_persona, with_tier_bounds
from tests.support import collect_rows, session_conf
from tests.warehouses import (
    append_rows,
    generate_edge_case_tables,
    make_order,
    write_warehouse,
)


def collect_by_key(df):
    return {key: tuple(values) for key, *values in collect_rows(df)}


def test_rfm_metrics_handle_edge_case_orders(spark, tmp_path):
    orders = [
        make_order(1, None, "2025-01-10T06:00:00Z"),
        make_order(2, 1, "2025-01-08T18:00:00Z", "0.1"),
        make_order(2, 1, "2025-01-01T06:00:00Z", "0.2"),
        make_order(None, 2, "2025-01-09T06:00:00Z", "-5"),
        make_order(3, 3, "soon", "free"),
    ]
    assert collect_by_key(
        plans.rfm_metrics(spark, write_warehouse(tmp_path, shop_orders=orders))
    ) == {
        1: (datetime(2025, 1, 1, 6), datetime(2025, 1, 8, 18), 2, 0.3, 1, 9),
        2: (datetime(2025, 1, 9, 6), datetime(2025, 1, 9, 6), 0, -5.0, 1, 1),
        3: (None, None, 1, 0.0, 0, None),
    }


def test_audience_and_churn_penalty_at_cycle_boundaries(spark, tmp_path):
    dates_by_age = {
        0: "2025-06-30",
        30: "2025-05-31",
        31: "2025-05-30",
        60: "2025-05-01",
        61: "2025-04-30",
    }
    orders = [
        make_order(age, age, day, str(max(age, 1))) for age, day in dates_by_age.items()
    ]
    orders += [
        *[make_order(7, 100, "2025-06-30", "0.5")] * 2,
        make_order(None, 101, "2025-06-30"),
        make_order(8, 102, None),
    ]
    segments_df = plans.customer_segments(
        spark, write_warehouse(tmp_path, shop_orders=orders)
    )
    assert collect_by_key(
        segments_df.select("profile_id", "audience_type", "aov", "predicted_cltv")
    ) == {
        0: ("New", 1.0, 1095.0),
        30: ("New", 30.0, 1095.0),
        31: ("Inactive", 31.0, 547.5),
        60: ("Inactive", 60.0, 547.5),
        61: ("Inactive", 61.0, 109.5),
        100: ("Returning", 0.5, 1095.0),
        101: ("Returning", None, None),
        102: ("Returning", 10.0, None),
    }


def test_identical_customers_all_get_high_tiers(spark, tmp_path):
    source = write_warehouse(
        tmp_path, shop_orders=[make_order(i, i, "2025-01-01") for i in range(4)]
    )
    assert set(collect_by_key(plans.rfm_tiers(spark, source)).values()) == {
        ("High", "High", "High")
    }


def test_revenue_overrides_change_tiers_but_not_displayed_bounds(spark, tmp_path):
    orders = [make_order(i, i, "2025-01-01", str(10 * i)) for i in range(5)]
    settings = TenantSettings(
        revenue_low_override=0, revenue_high_override=20, vip_purchase_min=1
    )
    segments_df = plans.customer_segments(
        spark, write_warehouse(tmp_path, shop_orders=orders), settings=settings
    )
    labels = collect_by_key(
        segments_df.select(
            "profile_id", "m_tier", "monetary_min", "monetary_max", "name_of_segment"
        )
    )
    assert [labels[profile_id] for profile_id in range(3)] == [
        ("Low", 0, 9, "At Risk_New_Purchase 1+"),
        ("Medium", 10, 29, "Loyal_New_Purchase 1+"),
        ("High", 30, None, "VIP_New_Purchase 1+"),
    ]


def test_tier_bounds_round_cutoffs_half_to_even(spark):
    tiers_df = create_small_df(
        spark,
        [(tier,) * 3 for tier in rules.TIERS],
        "f_tier string, m_tier string, r_tier string",
    )
    cutoffs = {
        "frequency": (0.5, 2.5),
        "total_revenue": (9.5, 10.5),
        "recency_days": (3.5, 8.0),
    }
    for metric, (low, high) in cutoffs.items():
        tiers_df = tiers_df.withColumns(
            {f"{metric}_low": lit(low), f"{metric}_high": lit(high)}
        )
    assert {
        tier: row[-6:]
        for tier, row in collect_by_key(with_tier_bounds(tiers_df)).items()
    } == {
        "High": (2, None, 10, None, 0, 4),
        "Medium": (0, 1, 10, 9, 5, 8),
        "Low": (0, -1, 0, 9, 9, None),
    }


def test_round_to_cents_uses_binary_float_value(spark):
    amounts_df = create_small_df(
        spark, [(0.575,), (0.125,), (0.375,), (-2.675,)], "amount double"
    )
    assert collect_rows(amounts_df.select(rules.round_to_cents(col("amount")))) == [
        (0.57,),
        (0.12,),
        (0.38,),
        (-2.68,),
    ]


def test_assigns_persona_for_every_label_combination(spark):
    audiences = ("New", "Returning", "Inactive")
    engaged_levels = ("High", "Very High")
    combinations = product(rules.MACRO_SEGMENTS, audiences, LEVEL_RANGES)
    expected = {labels: "{} {} ({})".format(*labels) for labels in combinations}
    for level in LEVEL_RANGES:
        if level in engaged_levels:
            expected["VIP", "Returning", level] = "Champions"
            expected["Loyal", "Returning", level] = "Community Builders"
            expected["At Risk", "Returning", level] = "Emotionally Engaged | Not Buying"
        else:
            expected |= {
                ("VIP", audience, level): "High Value | Silent"
                for audience in audiences
            }
            expected["At Risk", "Inactive", level] = "Cold"
    labels_df = create_small_df(
        spark,
        list(expected),
        "macro_segment string, audience_type string, engagement_level string",
    )
    assert {
        row[:3]: row[3] for row in collect_rows(with_persona(labels_df))
    } == expected


def test_trial_selects_lowest_order_ids_and_computes_recency_from_them(spark, tmp_path):
    orders = [make_order(None, 1, "2025-06-01"), make_order(9, 2, "2025-05-01")]
    orders += [make_order(2, 3, "2025-01-01"), make_order(1, None, "2025-01-03")]
    trial_df = plans.trial_order_limit(
        spark, write_warehouse(tmp_path, shop_orders=orders), order_limit=2
    )
    assert collect_rows(trial_df.select("profile_id", "recency_days")) == [(3, 2)]


def test_metrics_thresholds_and_rounding_match_pandas(spark, sample_data):
    orders = pd.read_parquet(f"{sample_data}/shop_orders.parquet")
    # Parse row by row: on a whole column, pandas applies the previous row's UTC offset to a naive timestamp.
    parsed_times = orders.processed_at.str.strip().apply(
        pd.to_datetime, errors="coerce", format="ISO8601", utc=True
    )
    order_times = pd.to_datetime(parsed_times)
    prices = pd.to_numeric(orders.current_total_price, errors="coerce")
    expected = pd.DataFrame(
        {
            "frequency": orders.id.notna().groupby(orders.profile_id).sum(),
            "recency_days": (order_times.max() - order_times)
            .dt.days.groupby(orders.profile_id)
            .min()
            .fillna(0),
            "total_revenue": prices.groupby(orders.profile_id).sum(),
        }
    )
    actual = (
        plans.customer_segments(spark, sample_data)
        .toArrow()
        .to_pandas()
        .sort_values("profile_id")
    )
    assert actual[expected.columns].to_numpy() == pytest.approx(
        expected.to_numpy(), rel=1e-12
    )
    assert actual.historical_cltv.equals(actual.total_revenue.round(2))
    for metric, low, high, *_ in collect_rows(plans.rfm_thresholds(spark, sample_data)):
        assert [low, high] == pytest.approx(
            expected[metric].quantile([0.25, 0.75]).tolist(), rel=1e-12
        )


def test_segments_are_identical_regardless_of_partitioning(
    spark, awkward_data, tmp_path
):
    for table, rows in generate_edge_case_tables(seed=7).items():
        for start in range(3):
            append_rows(tmp_path, table, rows[::-1][start::3])
    expected = collect_by_key(plans.customer_segments(spark, awkward_data))
    with session_conf(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
    ):
        assert collect_by_key(plans.customer_segments(spark, str(tmp_path))) == expected
