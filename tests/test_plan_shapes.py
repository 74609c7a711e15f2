"""Test the physical plan properties that the jobs rely on at scale."""

import re
from collections import Counter
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter

from patronlens import plans
from patronlens.event_kinds import ACTION_TABLES
from tests.support import collect_rows, session_conf


@pytest.fixture
def plans_of(spark, tiny_data, monkeypatch):
    """Return a function that captures the physical plans of a query's materialized steps, then its final result."""

    def get_physical_plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    def capture_plans(query):
        intermediate_plans = []
        original_parquet = DataFrameWriter.parquet

        def record_plan_and_write(writer, path):
            intermediate_plans.append(get_physical_plan(writer._df))
            original_parquet(writer, path)

        monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
        with session_conf(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            final_plan = get_physical_plan(query(spark, tiny_data))
        return "\n".join([*intermediate_plans, final_plan])

    return capture_plans


def extract_file_scans(plan):
    return re.findall(
        r"FileScan parquet.*/(\w+)\.parquet\].*PushedFilters: \[(.*)\], ReadSchema: (.*)",
        plan,
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_customer_segments_avoids_expensive_operators_and_prunes_scans(
    spark, plans_of, broadcast_limit
):
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        plan = plans_of(plans.customer_segments)
    assert not re.search(
        r"Python|Pandas|Cartesian|NestedLoop|percentile\(|collect_list", plan
    )

    single_scans = dict.fromkeys(["shop_orders", "contest_entries", *ACTION_TABLES], 1)
    assert Counter(
        table for table, _, _ in extract_file_scans(plan)
    ) == single_scans | {"member_comments": 2, "member_profiles": 2}
    for table, pushed_filters, read_schema in extract_file_scans(plan):
        assert not re.search("body|note|loaded_at", read_schema)
        assert (
            table not in ACTION_TABLES
            or "GreaterThanOrEqual(created_at,2025-04-01" in pushed_filters
        )


def test_joins_respect_broadcast_threshold(plans_of, no_broadcasts):
    plan = plans_of(plans.persona_rollup)
    assert "Broadcast" not in plan
    assert "salt" in plan


def test_event_scoring_avoids_window_functions(plans_of):
    assert "Window" not in plans_of(plans.scored_events)


def test_top_n_limit_is_applied_before_shuffle(plans_of):
    assert re.search(
        r"WindowGroupLimit .* 100, Partial", plans_of(plans.winback_targets)
    )


def test_large_top_n_avoids_window_partitioned_by_tenant(spark, plans_of, tiny_data):
    top_5000_query = partial(plans.winback_targets, per_tenant=5000)
    assert "row_number() windowspecdefinition(tenant_id" not in plans_of(top_5000_query)
    top_100_rows = collect_rows(plans.winback_targets(spark, tiny_data))
    assert top_100_rows and sorted(
        collect_rows(top_5000_query(spark, tiny_data).where("target_rank <= 100"))
    ) == sorted(top_100_rows)


def test_plan_omits_skew_branch_without_hot_keys(plans_of):
    assert [
        table
        for table, _, _ in extract_file_scans(plans_of(plans.purchase_cycle_estimate))
    ].count("shop_orders") == 1
