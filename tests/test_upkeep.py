"""Tests for the scheduled run, extract, deleted-member purge and tenant backfills."""

from datetime import date, datetime, timedelta, timezone

import pytest

from patronlens import Warehouse, jobs, plans
from patronlens.jobs.purge import PURGED_TABLES
from patronlens.jobs.tenants import SNAPSHOT_COLUMNS
from patronlens.sinks import StoredTable
from patronlens.sources import Catalog
from tests.support import (
    Stopped,
    assert_same_rows,
    copy_tables_as_of,
    collect_rows,
    fetch_sql_rows,
    stop_before_commit,
)
from tests.warehouses import (
    TODAY,
    make_action,
    append_rows,
    make_order,
    make_tenant,
    write_warehouse,
)


def test_analysis_time_at_latest_order_matches_default_segments(spark, awkward_data):
    ((latest_order_time,),) = fetch_sql_rows(
        awkward_data, "SELECT max(processed_at) FROM orders_typed"
    )
    tokyo_time = (latest_order_time + timedelta(hours=9)).replace(
        tzinfo=timezone(timedelta(hours=9))
    )
    segments_df = plans.customer_segments(spark, awkward_data, analysis_time=tokyo_time)
    assert_same_rows(
        collect_rows(segments_df),
        fetch_sql_rows(awkward_data, "SELECT * FROM customer_segments"),
    )


def test_purge_preserves_revenue_and_scores_and_recovers_from_interruption(
    spark, tmp_path
):
    source = write_warehouse(
        tmp_path,
        member_profiles=[{"id": 1}],
        shop_orders=[
            make_order(1, 1, None, note="mine"),
            *[make_order(2, 9, None, "7", note="theirs")] * 2,
        ],
        contest_entries=[{"id": 4, "profile_id": 9}],
        member_comments=[
            make_action(profile_id, 0, external_id=4) for profile_id in (1, 8, 9, None)
        ],
    )
    output = f"{tmp_path}/output"
    with stop_before_commit("member_comments"), pytest.raises(Stopped):
        jobs.deleted_member_purge(spark, source, output=output)
    report = [
        row
        for row in collect_rows(jobs.deleted_member_purge(spark, source, output=output))
        if any(row[1:])
    ]
    assert report == [
        ("shop_orders", 1, 2, 3, 2),
        ("contest_entries", 1, 1, 1, 1),
        ("member_comments", 2, 2, 2, 1),
    ]

    StoredTable(spark, f"{output}/purged/member_profiles").replace(
        Catalog(spark, source).read("member_profiles")
    )
    purged = Warehouse(f"{output}/purged", "stored")
    retained_orders_df = Catalog(spark, purged).read(
        "shop_orders", "profile_id", "current_total_price", "note"
    )
    assert_same_rows(
        collect_rows(retained_orders_df),
        [(1, "10", "mine"), (None, "7", None), (None, "7", None)],
    )
    assert collect_rows(
        plans.raw_engagement_scores(spark, purged).select("profile_id", "raw_score")
    ) == [(1, 7.5)]
    assert collect_rows(
        jobs.deleted_member_purge(spark, purged).select("purged_rows")
    ) == [(0,)] * len(PURGED_TABLES)


def test_backfilled_snapshots_match_point_in_time_tenant_segments(
    spark, no_broadcasts, awkward_data, tmp_path
):
    history = collect_rows(jobs.tenant_segment_backfill(spark, awkward_data))
    assert len({row[0] for row in history}) == 12
    for as_of in (date(2024, 7, 31), date(2025, 3, 31), date(2025, 6, 30)):
        query = f"SELECT DATE '{as_of}', {', '.join(SNAPSHOT_COLUMNS[1:])} FROM tenant_segments"
        expected = fetch_sql_rows(
            copy_tables_as_of(awkward_data, as_of, tmp_path / str(as_of)), query
        )
        assert_same_rows([row for row in history if row[0] == as_of], expected)


def test_backfill_rerun_overwrites_only_selected_tenant_and_date(spark, tmp_path):
    orders = [
        make_order(1, 1, "2025-01-01", tenant_id=tenant, loaded_at=datetime(2026, 1, 1))
        for tenant in ("a/b", "c", "d")
    ]
    source = write_warehouse(
        tmp_path,
        shop_orders=orders,
        tenant_configs=[make_tenant("a/b"), make_tenant("c")],
    )

    def backfill_frequencies(**options):
        history_df = jobs.tenant_segment_backfill(
            spark, source, output=f"{tmp_path}/output", **options
        )
        return sorted(
            collect_rows(
                history_df.selectExpr("month(as_of)", "tenant_id", "frequency")
            )
        )

    assert backfill_frequencies(as_of=date(2025, 5, 31), months=1) == [
        (5, "a/b", 1),
        (5, "c", 1),
    ]
    assert collect_rows(
        StoredTable(spark, f"{tmp_path}/output/skipped_tenants").read()
    ) == [("d", "no settings")]
    append_rows(source, "shop_orders", orders)
    june_rows = [(6, "a/b", 2), (6, "c", 2)]
    assert backfill_frequencies(months=2, resume=True) == [
        (5, "a/b", 1),
        (5, "c", 1),
        *june_rows,
    ]
    assert backfill_frequencies(as_of=date(2025, 5, 31), months=1, tenants=["a/b"]) == [
        (5, "a/b", 2),
        (5, "c", 1),
        *june_rows,
    ]


def test_engagement_backfill_weights_and_normalizes_per_tenant_and_month_end(
    spark, tmp_path
):
    tenant_by_member = {1: "a", 2: "a", 3: "b", 4: "b", 5: "without settings"}
    likes = [
        make_action(member, days_ago, external_type="POST")
        for member, days_ago in [(1, 30), (2, 35), (3, 0), (4, 30), (5, 0)]
    ]
    source = write_warehouse(
        tmp_path,
        member_profiles=[
            {"id": member, "tenant_id": tenant}
            for member, tenant in tenant_by_member.items()
        ],
        member_likes=likes,
        tenant_configs=[
            make_tenant("a"),
            make_tenant("b", engagement_weights={"like": 10}),
        ],
    )

    def backfill_scores(**options):
        history_df = jobs.tenant_engagement_backfill(
            spark, source, output=f"{tmp_path}/output", **options
        )
        return sorted(
            collect_rows(
                history_df.selectExpr(
                    "month(as_of)", "profile_id", "raw_score", "ces_score"
                )
            )
        )

    unchanged = [
        (5, 1, 1.5, 100),
        (5, 2, 1.2, 0),
        (5, 4, 15.0, None),
        (6, 1, 1.0, 100),
        (6, 2, 0.7, 0),
    ]
    assert backfill_scores(months=2) == [*unchanged, (6, 3, 15.0, 100), (6, 4, 10.0, 0)]
    append_rows(source, "member_likes", likes)
    assert backfill_scores(months=1, tenants=["b"]) == [
        *unchanged,
        (6, 3, 36.0, 100),
        (6, 4, 24.0, 0),
    ]
