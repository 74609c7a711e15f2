"""Tests for event rules and engagement scoring, using inputs small enough to verify by hand."""

from collections import Counter
from datetime import date

import pytest

from patronlens import TenantSettings, plans
from patronlens.event_kinds import ACTION_TABLES
from patronlens.operators.engagement import normalize_scores
from patronlens.operators.events import explode_occurrences
from patronlens.operators.frames import create_small_df
from tests.support import assert_same_rows, collect_rows, fetch_sql_rows
from tests.warehouses import TODAY, make_action, make_tenant, write_warehouse

MEMBERS = [{"id": profile_id} for profile_id in range(-1, 100)]


def make_likes(profile_id, days_ago=20, times=1):
    return [make_action(profile_id, days_ago, external_type="POST")] * times


def compute_raw_scores(spark, folder, rows, **options):
    source = write_warehouse(folder, member_profiles=MEMBERS, member_likes=rows)
    return dict(
        collect_rows(
            plans.raw_engagement_scores(spark, source, **options).select(
                "profile_id", "raw_score"
            )
        )
    )


def test_all_eighteen_rules_emit_events(spark, tmp_path):
    def make_actions_with_codes(column, *codes):
        return [
            make_action(1, 0, **{column: code})
            for code in (*codes, "post", "POST ", None)
        ]

    activity_types = (
        "MESSAGE_CLICKED",
        "MESSAGE_READ",
        "SCRATCH_CARD_OPENED",
        "VOUCHER_PURCHASED",
        "SIGNED_IN",
    )
    complete_profile = {
        "name": "",
        "email": "",
        "photo_asset_id": 0,
        "last_updated_at": TODAY,
    }
    source = write_warehouse(
        tmp_path,
        member_profiles=[
            {
                "id": 1,
                "referred_profile_id": 404,
                "created_at": TODAY,
                **complete_profile,
            }
        ],
        member_likes=make_actions_with_codes(
            "external_type", "POST", "CONTEST", "COMMENT"
        ),
        member_comments=[
            make_action(1, 0, external_type="POST", external_id=7),
            make_action(1, 0, external_type="CONTEST", external_id=8),
        ],
        contest_entries=[{"id": 7}, {"id": 7}],
        push_outs=make_actions_with_codes("external_type", "POST", "CONTEST"),
        profile_activities=make_actions_with_codes(
            "type", *activity_types, "SHOPIFY_DISCOUNT_PURCHASED"
        ),
        member_posts=make_actions_with_codes(
            "post_type", "POLL", "SURVEY", "QUIZ", "CONTEST", "POST", "STORY"
        ),
        post_assets=[make_action(1, 0)],
        wallet_transactions=make_actions_with_codes("state", "SUCCESS", "PENDING"),
    )
    events = collect_rows(
        plans.engagement_events(spark, source).select("event_name", "base_weight")
    )
    counts = Counter(name for name, _ in events)
    assert len(counts) == 18
    assert {name for name, count in counts.items() if count > 1} == {
        "Contest Comments",
        "Email click",
    }
    assert sum(weight for _, weight in events) == 121


def test_scoring_excludes_admins_unknown_profiles_and_undated_rows(spark, tmp_path):
    profiles = [
        {"id": 1, "tenant_admin": True},
        {"id": 2, "tenant_admin": False},
        {"id": 3},
        {"id": 4},
    ]
    rows = [
        *make_likes(1),
        *make_likes(2),
        *make_likes(3),
        *make_likes(99),
        *make_likes(None),
        make_likes(4)[0] | {"created_at": None},
    ]
    source = write_warehouse(tmp_path, member_profiles=profiles, member_likes=rows)
    assert collect_rows(plans.engagement_scores(spark, source)) == [
        (2, None, "Very Low"),
        (3, None, "Very Low"),
    ]


def test_recency_bands_and_lookback_window_boundary(spark, tmp_path):
    expected = {
        -1: 1.5,
        0: 1.5,
        3: 1.5,
        4: 1.2,
        14: 1.2,
        15: 1.0,
        30: 1.0,
        31: 0.7,
        90: 0.7,
    }
    assert (
        compute_raw_scores(
            spark,
            tmp_path,
            [row for age in (*expected, 91) for row in make_likes(age, age)],
        )
        == expected
    )


def test_frequency_bands(spark, tmp_path):
    expected = {1: 1.0, 2: 2.4, 3: 3.6, 4: 5.6, 7: 9.8, 8: 12.8, 15: 24.0, 16: 27.2}
    assert (
        compute_raw_scores(
            spark,
            tmp_path,
            [row for count in expected for row in make_likes(count, times=count)],
        )
        == expected
    )


def test_weights_and_as_of_date_are_configurable(spark, tmp_path):
    options = {
        "settings": TenantSettings(engagement_weights={"like": 0.1}),
        "as_of": date(2025, 3, 1),
    }
    assert compute_raw_scores(
        spark, tmp_path, make_likes(1, 200, times=3) + make_likes(2, 212), **options
    ) == {1: 0.252}


def test_engagement_level_uses_unrounded_score(spark):
    scores_expr = "explode(array(0, 0.0035, 0.14699999999, 0.147, 0.287, 0.427, 0.5642, 0.567, 0.7)) AS score"
    normalized_df = normalize_scores(spark.range(1).selectExpr(scores_expr)).orderBy(
        "score"
    )
    assert collect_rows(normalized_df.select("ces_score", "engagement_level")) == [
        (0, "Very Low"),
        (1, "Very Low"),
        (21, "Very Low"),
        (21, "Low"),
        (41, "Medium"),
        (61, "High"),
        (81, "High"),
        (81, "Very High"),
        (100, "Very High"),
    ]


def test_single_active_customer_scores_zero_but_is_not_inactive(spark, tmp_path):
    orders = [{"id": 1, "profile_id": 1}, {"id": 2, "profile_id": 2}]
    source = write_warehouse(
        tmp_path,
        member_profiles=MEMBERS,
        member_likes=make_likes(1),
        shop_orders=orders,
    )
    personas_df = plans.customer_personas(spark, source).select(
        "profile_id", "ces_score", "engagement_level"
    )
    assert sorted(collect_rows(personas_df)) == [
        (1, 0, "Very Low"),
        (2, 0, "Not Active"),
    ]


def test_extreme_weights_in_one_tenant_do_not_corrupt_any_scores(spark, tmp_path):
    source = write_warehouse(
        tmp_path,
        tenant_configs=[
            make_tenant("acme"),
            make_tenant("giant", engagement_weights={"like": 1e200}),
        ],
        member_profiles=[
            {"id": 1},
            {"id": 2},
            {"id": 3, "tenant_id": "giant"},
            {"id": 4, "tenant_id": "giant"},
        ],
        member_likes=[
            *make_likes(1),
            *make_likes(2, 0),
            *make_likes(3),
            *make_likes(4, 0),
        ],
    )
    scores_df = plans.tenant_engagement_scores(spark, source).select(
        "profile_id", "raw_score", "ces_score"
    )
    assert_same_rows(
        collect_rows(scores_df),
        [(1, 1.0, 0), (2, 1.5, 100), (3, 1e200, 0), (4, 1.5e200, 100)],
    )


@pytest.mark.parametrize(
    ("weights", "least"),
    [
        ({"quiz": 1e14}, 1.0),
        ({"like": 1e-13}, 1e-13),
        ({"like": 1 / 3, "poll": 1e-200, "quiz": 1e200}, 1 / 3),
    ],
)
def test_mixed_magnitude_weights_preserve_precision(spark, tmp_path, weights, least):
    configs = [make_tenant("acme", engagement_weights=weights)]
    rows = [*make_likes(1), *make_likes(2, 0)]
    source = write_warehouse(
        tmp_path, tenant_configs=configs, member_profiles=MEMBERS, member_likes=rows
    )
    expected = [
        (pytest.approx(least * factor, rel=1e-15, abs=0), score)
        for factor, score in [(1, 0), (1.5, 100)]
    ]
    assert (
        sorted(
            collect_rows(
                plans.tenant_engagement_scores(spark, source).select(
                    "raw_score", "ces_score"
                )
            )
        )
        == expected
    )
    single_tenant_df = plans.raw_engagement_scores(
        spark, source, settings=TenantSettings(engagement_weights=weights)
    )
    assert (
        sorted(collect_rows(single_tenant_df.select("raw_score", "scaled_score")))
        == expected
    )


def test_normalized_score_is_null_when_decimal_sums_are_equal(spark, tmp_path):
    rows = [*make_likes(1), make_action(1, 20, external_type="CONTEST")]
    source = write_warehouse(
        tmp_path,
        member_profiles=MEMBERS,
        member_likes=rows,
        post_assets=[make_action(2, 20)],
    )
    settings = TenantSettings(
        engagement_weights={"like": 0.1, "contest_like": 0.47, "creator_post": 0.57}
    )
    assert collect_rows(
        plans.engagement_scores(spark, source, settings=settings).select("ces_score")
    ) == [(None,), (None,)]


def test_explode_occurrences_emits_one_row_per_occurrence(spark):
    expected = [(count, count) for count in (1, 10_000, 10_001, 25_000)]
    events_df = create_small_df(spark, expected, "event int, occurrences bigint")
    assert (
        sorted(collect_rows(explode_occurrences(events_df).groupBy("event").count()))
        == expected
    )


@pytest.mark.parametrize("tables", ["sample_data", "awkward_data", "empty_data"])
def test_repeated_row_impact_matches_scores_before_and_after_deduplication(
    request, spark, tables
):
    source_dir = request.getfixturevalue(tables)
    dedup_projections = dict.fromkeys(
        [*ACTION_TABLES, "contest_entries"],
        "DISTINCT * REPLACE (NULL::TIMESTAMP AS loaded_at)",
    )
    raw, deduplicated = (
        {
            key: values
            for key, *values in fetch_sql_rows(
                source_dir, "SELECT * FROM stream_engagement_scores", projections
            )
        }
        for projections in (None, dedup_projections)
    )
    expected = [
        (
            key,
            *[
                value
                for pair in zip(raw[key], deduplicated[key], strict=True)
                for value in pair
            ],
        )
        for key in raw
        if raw[key] != deduplicated[key]
    ]
    assert_same_rows(
        collect_rows(plans.repeated_row_impact(spark, source_dir)), expected
    )
