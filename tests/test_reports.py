"""Test reports and campaign lists on small datasets with hand-calculated results."""

from datetime import date, datetime

from patronlens import TenantSettings, plans
from tests.support import assert_same_rows, collect_rows, fetch_sql_rows
from tests.warehouses import make_action, make_order, make_tenant, write_warehouse

MEMBERS = [{"id": profile_id} for profile_id in range(10)]


def make_likes(profile_id, days_ago=20, times=1):
    return [make_action(profile_id, days_ago, external_type="POST")] * times


def test_vip_candidates_are_one_average_order_from_qualifying(spark, tmp_path):
    # Customer revenues are 10, 40, 360, 400 and 500, so the High tier starts at 400.
    prices_by_buyer = {
        1: ["10"],
        2: ["10"] * 4,
        3: ["90"] * 4,
        4: ["100"] * 4,
        5: ["100"] * 5,
    }
    orders = [
        make_order(1, buyer, "2025-06-01", price)
        for buyer, prices in prices_by_buyer.items()
        for price in prices
    ]
    candidates_df = plans.vip_candidates(
        spark, write_warehouse(tmp_path, shop_orders=orders)
    )
    assert sorted(collect_rows(candidates_df)) == [
        (3, "Loyal", "Returning", 4, 90, 40),
        (4, "Loyal", "Returning", 4, 100, 0),
    ]


def test_upcoming_lapses_exclude_customers_without_order_dates(spark, tmp_path):
    orders = [
        make_order(1, 1, "2025-06-30"),
        make_order(2, 2, "2025-06-27"),
        make_order(3, 3, "2025-06-26"),
        make_order(4, 4, None),
    ]
    source = write_warehouse(
        tmp_path,
        shop_orders=orders,
        tenant_configs=[make_tenant("acme", expected_cycle_days=3)],
    )
    expected = [("acme", 1, "New", 4, 5475), ("acme", 2, "New", 1, 1825)]
    assert sorted(collect_rows(plans.upcoming_lapses(spark, source))) == expected


def test_fading_members_exclude_members_with_rising_engagement(spark, tmp_path):
    # The scale ranges from -6.3 to 1.5. In two weeks, members 1-3 score 0.7, 1.0 and 0.7, and member 4 has no score.
    likes = [
        *make_likes(1, 40),
        *make_likes(2, 1),
        *make_likes(3, 30),
        *make_likes(4, 80),
    ]
    source = write_warehouse(
        tmp_path,
        member_profiles=MEMBERS,
        member_likes=likes,
        post_assets=[make_action(1, 85)],
    )
    fading_df = plans.fading_members(
        spark, source, settings=TenantSettings(engagement_weights={"creator_post": -10})
    )
    assert collect_rows(fading_df) == [(4, 90, "Very High", "Not Active")]


def test_lower_top_percentile_raises_engagement_levels_of_non_outliers(spark, tmp_path):
    # The raw scores are 0.7, 1.0, 1.2, 1.5 and 27.2.
    likes = [
        *make_likes(1, 40),
        *make_likes(2),
        *make_likes(3, 5),
        *make_likes(4, 0),
        *make_likes(5, times=16),
    ]
    source = write_warehouse(tmp_path, member_profiles=MEMBERS, member_likes=likes)
    very_low_transitions = [
        ("Very Low", level, 1) for level in ("High", "Low", "Very High", "Very Low")
    ]
    transitions_df = plans.scale_what_if(spark, source, top_percentile=0.75)
    assert sorted(collect_rows(transitions_df)) == [
        ("Very High", "Very High", 1),
        *very_low_transitions,
    ]


def test_order_attribution_is_proportional_to_previous_day_scores(spark, tmp_path):
    # The day before the order, the two likes in the window score (1.5 + 0.7) * 1.2 = 2.64, and the post 6 * 1.2 = 7.2.
    orders = [
        make_order(1, 1, "2025-06-30", "98.4"),
        make_order(2, None, "2025-06-30"),
        make_order(3, 2, "2025-05-01"),
    ]
    source = write_warehouse(
        tmp_path,
        member_profiles=MEMBERS,
        member_likes=[
            row for days_ago in (0, 4, 91, 92) for row in make_likes(1, days_ago)
        ],
        post_assets=[make_action(1, 5)],
        shop_orders=[*orders, make_order(4, 1, None)],
    )
    may, june = date(2025, 5, 1), date(2025, 6, 1)
    attributed = [
        (june, "Like", 1, 2.64 / 9.84, 26.4),
        (june, "Creator post", 1, 7.2 / 9.84, 72.0),
    ]
    unattributed = [(june, "Guest", 1, 1.0, 10.0), (may, "None", 1, 1.0, 10.0)]
    assert_same_rows(
        collect_rows(plans.order_attribution(spark, source)), attributed + unattributed
    )


def test_cleaned_segments_report_label_changes_from_order_deduplication(
    spark, tmp_path
):
    current_orders = [
        make_order(1, 1, "2025-06-30"),
        make_order(2, 2, "2025-06-30", "15"),
        *[make_order(None, 2, "2025-06-30", "1")] * 2,
    ]
    duplicate_orders = [
        current_orders[0],
        make_order(2, 3, "2025-06-30", loaded_at=datetime(2025, 6, 1)),
    ]
    source = write_warehouse(tmp_path, shop_orders=current_orders + duplicate_orders)
    rows = sorted(collect_rows(plans.cleaned_customer_segments(spark, source)))
    clean_source = write_warehouse(tmp_path / "clean", shop_orders=current_orders)
    assert_same_rows(
        [row[:28] for row in rows],
        fetch_sql_rows(clean_source, "SELECT * FROM customer_segments"),
    )
    changed_columns = "audience_type,m_tier,macro_segment,purchase_tier,persona_overlay"
    assert [row[28:] for row in rows] == [
        (
            2,
            20,
            "Loyal_Returning_Purchase 2",
            "Loyal Returning (Not Active)",
            changed_columns,
        ),
        (1, 17, "Loyal_New_Purchase 1", "Loyal New (Not Active)", "f_tier,m_tier"),
    ]


def test_tier_range_mismatches_count_customers_outside_displayed_range(spark, tmp_path):
    # The thresholds are 10.2 and 29.6, displayed as 10 and 30, so the Low range ends at 9 and Medium at 29.
    prices = ["1", "9.5", "10.2", "15", "20", "29.5", "29.6", "40", "50"]
    source = write_warehouse(
        tmp_path,
        shop_orders=[
            make_order(1, buyer, None, price) for buyer, price in enumerate(prices)
        ],
    )
    monetary_df = (
        plans.tier_range_mismatches(spark, source)
        .filter("figure = 'monetary'")
        .drop("figure")
    )
    assert sorted(collect_rows(monetary_df)) == [
        ("High", 3, 1, 0),
        ("Low", 3, 0, 2),
        ("Medium", 3, 0, 1),
    ]


def test_cohort_retention_groups_by_calendar_month(spark, tmp_path):
    purchases = [
        (1, "2024-12-31"),
        (2, "2024-12-01"),
        (1, "2025-02-01"),
        (1, "2025-02-28"),
        (3, "2025-02-10"),
        (3, None),
    ]
    source = write_warehouse(
        tmp_path,
        shop_orders=[
            make_order(1, buyer, order_date) for buyer, order_date in purchases
        ],
    )
    assert sorted(collect_rows(plans.cohort_retention(spark, source))) == [
        (date(2024, 12, 1), 0, 2, 2, 1.0, 10.0),
        (date(2024, 12, 1), 2, 2, 1, 0.5, 20.0),
        (date(2025, 2, 1), 0, 1, 1, 1.0, 10.0),
    ]


def test_revenue_deciles_handle_fewer_than_ten_customers(spark, tmp_path):
    prices = {1: "70", 2: "20", 3: "20", 4: "-10", None: "999"}
    source = write_warehouse(
        tmp_path,
        shop_orders=[
            make_order(1, buyer, None, price) for buyer, price in prices.items()
        ],
    )
    expected = [
        (1, 1, 70, 70, 70, 0.7),
        (3, 1, 20, 20, 20, 0.9),
        (6, 1, 20, 20, 20, 1.1),
        (8, 1, -10, -10, -10, 1.0),
    ]
    assert sorted(collect_rows(plans.revenue_deciles(spark, source))) == expected


def test_members_stay_in_rolling_window_for_ninety_days(spark, tmp_path):
    source = write_warehouse(
        tmp_path,
        member_profiles=MEMBERS,
        member_likes=[*make_likes(1, 91, times=2), *make_likes(2, 1)],
    )
    counts_by_day = {
        day: counts
        for day, *counts in collect_rows(plans.rolling_active_members(spark, source))
    }
    assert len(counts_by_day) == 122
    expected = {
        (3, 30): [0, 0, 0],
        (3, 31): [1, 1, 2],
        (4, 1): [0, 1, 2],
        (6, 29): [1, 2, 3],
        (6, 30): [0, 1, 1],
    }
    assert {day: counts_by_day[date(2025, *day)] for day in expected} == expected


def test_source_audit_counts_each_data_quality_issue(spark, tmp_path):
    rows = [
        make_action(1, 1),
        make_action(None, 2),
        make_action(99, -1, id=2),
        make_action(1, 0, id=3, created_at=None),
    ]
    report = collect_rows(
        plans.source_audit(
            spark, write_warehouse(tmp_path, member_profiles=MEMBERS, push_outs=rows)
        )
    )
    assert len(report) == 9
    assert [row for row in report if any(row[1:])] == [
        ("push_outs", 4, 1, 1, 1, 1, 1, 1)
    ]


def test_change_feed_emits_inserts_and_updates(spark, tmp_path):
    labels = {"macro_segment": "Loyal", "audience_type": "New"}
    stored_rows = [
        {"profile_id": 1, **labels},
        {"profile_id": 2, **labels, "audience_type": "new"},
        {"profile_id": 9},
    ]
    orders = [make_order(1, buyer, "2025-06-01") for buyer in (1, 2, 3)]
    changes_df = plans.segment_change_feed(
        spark,
        write_warehouse(tmp_path, shop_orders=orders, stored_segments=stored_rows),
    )
    expected = [
        (2, "update", "Loyal", "Loyal", "new", "New"),
        (3, "insert", None, "Loyal", None, "New"),
    ]
    assert sorted(collect_rows(changes_df)) == expected


def test_holdout_is_stratified_and_deterministic_per_campaign(spark, tmp_path):
    source = write_warehouse(
        tmp_path,
        shop_orders=[make_order(1, buyer, None, str(buyer)) for buyer in range(40)],
    )
    control_groups = []
    for campaign in ("spring", "autumn", "spring"):
        holdout_df = plans.campaign_holdout(spark, source, campaign=campaign, one_in=4)
        control_groups.append(
            sorted(
                buyer
                for buyer, *_, is_control in collect_rows(holdout_df)
                if is_control
            )
        )
        assert [buyer // 4 for buyer in control_groups[-1]] == list(range(10))
    assert control_groups[0] == control_groups[2] != control_groups[1]


def test_second_order_curve_accounts_for_right_censoring(spark, tmp_path):
    order_days = {1: [1, 1, 3, 9], 2: [1, 11], 3: [1], 4: [25], None: [30]}
    orders = [
        make_order(1, buyer, f"2025-06-{day:02}")
        for buyer in order_days
        for day in order_days[buyer]
    ] + [make_order(1, 5, None)]
    curve_df = plans.second_order_curve(
        spark, write_warehouse(tmp_path, shop_orders=orders)
    )
    assert sorted(collect_rows(curve_df)) == [
        ("acme", 2, 4, 1, 0.25),
        ("acme", 10, 2, 1, 0.625),
    ]
