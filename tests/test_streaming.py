"""Tests that streaming results match batch results regardless of arrival order or interruptions."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from patronlens import TenantSettings, Warehouse, streaming
from patronlens.sinks import StoredTable
from patronlens.streaming.orders import read_lapse_alerts
from tests.support import assert_matches_definition, collect_rows, stop_before_commit
from tests.warehouses import (
    make_action,
    append_rows,
    generate_edge_case_tables,
    make_order,
    write_warehouse,
)

# Maps each stream to the table it commits last.
LAST_TABLES = {
    "stream_activity_dedup": "activities",
    "stream_contest_comments": "entries",
    "stream_daily_activity": "seen",
    "stream_engagement_events": "events",
    "stream_engagement_scores": "scores",
    "stream_lapse_alerts": "spans",
    "stream_rfm_upsert": "totals",
}


@pytest.mark.parametrize("name", streaming.__all__)
def test_stream_matches_batch_after_out_of_order_rows_crash_and_replay(
    spark, tmp_path, name
):
    tables = generate_edge_case_tables(seed=11, members=40)
    static_tables = (
        {"member_profiles"}
        if name == "stream_contest_comments"
        else {"member_profiles", "contest_entries"}
    )
    initial_load = {
        table: rows if table in static_tables else rows[::3]
        for table, rows in tables.items()
    }
    source = write_warehouse(tmp_path, **initial_load)

    def run_stream():
        return getattr(streaming, name)(
            spark, Warehouse(source, files_per_batch=1), output=f"{tmp_path}/output"
        )

    assert_matches_definition(run_stream(), source, name)

    # Delete the checkpoint commit markers so Spark replays the first micro-batch.
    for marker in tmp_path.glob("output/**/checkpoint/commits/*"):
        marker.unlink()
    run_stream()

    for table in tables.keys() - static_tables:
        append_rows(source, table, tables[table][1::3])
        append_rows(source, table, tables[table][2::3])
    with stop_before_commit(f"{LAST_TABLES[name]}/_commits/2"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        run_stream()
    assert_matches_definition(run_stream(), source, name)


def test_running_stream_retracts_lapse_alert_after_late_order(spark, tmp_path):
    source = write_warehouse(
        tmp_path,
        shop_orders=[make_order(1, 1, "2025-01-01"), make_order(2, 1, "2025-02-01")],
    )
    append_rows(tmp_path / "late", "shop_orders", [make_order(3, 1, "2025-01-02")])
    (late_file,) = tmp_path.glob("late/*/*")
    a_month_ago = time.time() - 30 * 86_400
    os.utime(late_file, (a_month_ago, a_month_ago))

    def wait_for_alerts(batch_id):
        for _ in range(600):
            if StoredTable(spark, f"{tmp_path}/lapse_stream/31_days/spans").has_batch(
                batch_id
            ):
                return collect_rows(read_lapse_alerts(spark, str(tmp_path)))
            time.sleep(0.2)
        raise TimeoutError(f"batch {batch_id} was never committed")

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streaming.stream_lapse_alerts,
            spark,
            source,
            output=str(tmp_path),
            interval="1 second",
        )
        try:
            assert wait_for_alerts(0) == [
                (1, datetime(2025, 1, 1), datetime(2025, 2, 1), datetime(2025, 2, 1))
            ]
            (tmp_path / "shop_orders.parquet/late.parquet").hardlink_to(late_file)
            assert wait_for_alerts(1) == []
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert future.result().isEmpty()


def test_daily_activity_applies_late_rows_and_bounds_directory_count(spark, tmp_path):
    source = write_warehouse(tmp_path, member_profiles=[{"id": 1}, {"id": 2}])
    for days_ago in (300, 5, 4, 3, 2, 1, 0):
        append_rows(
            source,
            "profile_activities",
            [make_action(1, days_ago, type="MESSAGE_READ")],
        )
    append_rows(
        source,
        "profile_activities",
        [make_action(member, 300, type="MESSAGE_READ") for member in (1, 2)],
    )
    counts_df = streaming.stream_daily_activity(
        spark, Warehouse(source, files_per_batch=1), output=f"{tmp_path}/output"
    )
    assert min(collect_rows(counts_df)) == (
        "acme",
        date(2024, 9, 3),
        "Email click",
        3,
        2,
    )
    stream_dir = tmp_path / "output/daily_activity_stream"
    assert all(
        len(StoredTable(spark, f"{stream_dir}/{name}").folders) <= 4
        for name in ("counts", "seen")
    )
    assert not (stream_dir / "checkpoint/state").exists()


def test_streaming_scores_reflect_updated_weights(spark, tmp_path):
    source = write_warehouse(
        tmp_path, member_profiles=[{"id": 1}], post_assets=[make_action(1, 20)]
    )
    for weight in (6, 0.5):
        settings = TenantSettings(engagement_weights={"creator_post": weight})
        scores_df = streaming.stream_engagement_scores(
            spark, source, output=f"{tmp_path}/output", settings=settings
        )
        assert collect_rows(scores_df) == [(1, weight, None, "Very Low")]
