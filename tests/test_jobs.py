"""What jobs do beyond their result: restarts, reruns and the tables that they write on the side."""

import json
from datetime import date, datetime

import pytest

from patronlens import TenantSettings, Warehouse, jobs, streaming
from patronlens.cli import main
from patronlens.errors import BatchError, SourceError
from patronlens.jobs.quarantine import read_accepted_orders
from patronlens.operators.orders import latest_versions
from patronlens.plans.inputs import read_orders
from patronlens.sinks import StoredTable, merge_by_key
from patronlens.sources import Catalog
from tests.support import (
    Stopped,
    assert_matches_definition,
    collect_rows,
    stop_before_commit,
)
from tests.warehouses import (
    LOAD_CUTS,
    VALID_PAYLOAD,
    make_action,
    append_rows,
    make_order,
    make_tenant,
    write_warehouse,
)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def build_cli_args(folder, source, command, settings=VALID_PAYLOAD):
    (folder / "env.yaml").write_text(
        f"sources: {{location: {source}}}\noutput: {folder}/output"
    )
    (folder / "tenant.json").write_text(json.dumps(settings))
    return [
        command,
        "--env",
        f"{folder}/env.yaml",
        "--settings",
        f"{folder}/tenant.json",
    ]


def test_the_command_line_stores_a_query_under_its_name(
    spark, tiny_data, tmp_path, output
):
    assert main(build_cli_args(tmp_path, tiny_data, "audience_types")) == 0
    assert_matches_definition(
        StoredTable(spark, f"{output}/audience_types").read(),
        tiny_data,
        "audience_types",
    )


def test_one_tenant_is_run_again_without_touching_the_others(spark, tmp_path, output):
    orders = [
        make_order(1, 1, "2025-01-01", tenant_id=name)
        for name in ("acme", "bolt", "broken", "unknown")
    ]
    configs = [
        make_tenant("acme"),
        make_tenant("bolt"),
        make_tenant("broken", top_percentile=75),
    ]
    source = write_warehouse(tmp_path, shop_orders=orders, tenant_configs=configs)
    jobs.tenant_segments(spark, source, output=output)
    before = StoredTable(spark, f"{output}/tenant_segments").folders

    append_rows(source, "shop_orders", orders)
    view = jobs.tenant_segments(spark, source, output=output, tenants=["bolt"])
    assert dict(collect_rows(view.select("tenant_id", "frequency"))) == {
        "acme": 1,
        "bolt": 2,
    }
    assert (
        StoredTable(spark, f"{output}/tenant_segments").folders["acme"]
        == before["acme"]
    )
    skipped = collect_rows(StoredTable(spark, f"{output}/skipped_tenants").read())
    assert sorted(skipped) == [
        ("broken", "invalid top_percentile"),
        ("unknown", "no settings"),
    ]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.segment_backfill, "segment_history"),
        (jobs.engagement_backfill, "engagement_history"),
    ],
)
def test_a_backfill_resumes_and_replaces_single_dates(
    spark, tiny_data, output, job, table
):
    def folders_after(**options):
        job(spark, tiny_data, output=output, **options)
        return StoredTable(spark, f"{output}/{table}").folders

    started = folders_after(as_of=date(2025, 4, 30), months=2)
    resumed = folders_after(resume=True)
    rerun = folders_after(as_of=date(2025, 5, 31), months=1)
    assert started.items() < resumed.items()
    assert [day for day in resumed if rerun[day] != resumed[day]] == ["2025-05-31"]
    assert_matches_definition(
        job(spark, tiny_data, output=output, resume=True), tiny_data, job.__name__
    )


def test_spells_are_merged_month_by_month_and_only_in_order(spark, tiny_data, output):
    jobs.segment_spells(
        spark, tiny_data, output=output, as_of=date(2025, 4, 30), months=10
    )
    with pytest.raises(BatchError, match="does not follow"):
        jobs.segment_spells(spark, tiny_data, output=output, months=1)
    for as_of in (
        date(2025, 5, 31),
        date(2025, 5, 31),
        date(2025, 6, 30),
        date(2025, 6, 30),
    ):
        spells = jobs.segment_spells(
            spark, tiny_data, output=output, as_of=as_of, months=1
        )
    assert_matches_definition(spells, tiny_data, "segment_spells")


@pytest.mark.parametrize(
    ("job", "options", "commit"),
    [
        (
            jobs.incremental_rfm_merge,
            {"load_cuts": LOAD_CUTS},
            "customer_totals/_commits/2",
        ),
        (
            jobs.latest_order_merge,
            {"load_cuts": LOAD_CUTS},
            "current_orders/_commits/3",
        ),
        (jobs.incremental_engagement_refresh, {}, "refreshed_scores/_commits/2"),
    ],
)
def test_an_incremental_job_can_be_stopped_restarted_and_repeated(
    spark, awkward_data, output, job, options, commit
):
    with stop_before_commit(commit), pytest.raises(Stopped):
        job(spark, awkward_data, output=output, **options)
    for _ in range(2):
        assert_matches_definition(
            job(spark, awkward_data, output=output, **options),
            awkward_data,
            job.__name__,
        )


@pytest.mark.parametrize("job", [jobs.incremental_rfm_merge, jobs.latest_order_merge])
def test_a_second_file_of_a_load_and_an_older_load_are_merged(
    spark, tmp_path, output, job
):
    source = tmp_path / "shop 100%"
    for number, hour in [(1, 10), (2, 10), (3, 9)]:
        append_rows(
            source,
            "shop_orders",
            [make_order(number, number, None, loaded_at=datetime(2025, 1, 1, hour))],
        )
        merged = job(spark, str(source), output=output)
    assert sorted(collect_rows(merged.select("profile_id"))) == [(1,), (2,), (3,)]


def test_rewritten_files_are_neither_passed_over_nor_merged_twice(
    spark, tmp_path, output
):
    def merge_rewritten(name, hours):
        rows = [
            make_order(hour, 1, None, loaded_at=datetime(2025, 1, 1, hour))
            for hour in hours
        ]
        for path in tmp_path.glob(f"{name}/*/*.parquet"):
            path.unlink()
        append_rows(tmp_path / name, "shop_orders", rows)
        metrics = jobs.incremental_rfm_merge(
            spark, f"{tmp_path}/{name}", output=output, load_cuts=[date(2024, 1, 1)]
        )
        return metrics.first().frequency

    assert [
        merge_rewritten("a", [5]),
        merge_rewritten("a", [5, 6]),
        merge_rewritten("b", [5, 6, 7]),
    ] == [1, 2, 3]
    with pytest.raises(
        SourceError, match="'shop_orders' has 4 rows .* but 3 were merged"
    ):
        merge_rewritten("b", [4, 5, 6, 7])


def test_a_database_source_fails_by_name_when_a_merged_load_has_grown(
    spark, tmp_path, output
):
    warehouse = Warehouse(
        "app", "jdbc", options={"url": f"jdbc:derby:memory:{tmp_path.name};create=true"}
    )

    def merge_load(hour):
        append_rows(
            tmp_path / str(hour),
            "shop_orders",
            [make_order(hour, 1, "", loaded_at=datetime(2025, 1, 1, hour))],
        )
        load = Catalog(spark, f"{tmp_path}/{hour}").read("shop_orders").drop("note")
        load.write.jdbc(warehouse.options["url"], "app.shop_orders", "append")
        return collect_rows(
            jobs.incremental_rfm_merge(spark, warehouse, output=output).select(
                "frequency"
            )
        )

    assert [merge_load(10), merge_load(11)] == [[(1,)], [(2,)]]
    with pytest.raises(
        SourceError,
        match="'shop_orders' has 3 rows .* up to 2025-01-01 11:00:00, but 2",
    ):
        merge_load(9)


def test_a_second_refresh_on_one_day_sees_new_rows_and_new_weights(
    spark, tmp_path, output
):
    def scores(**options):
        changes = jobs.incremental_engagement_refresh(
            spark, source, output=output, **options
        )
        return dict(collect_rows(changes.select("profile_id", "ces_score")))

    source = write_warehouse(
        tmp_path,
        member_profiles=[{"id": 1}, {"id": 2}],
        post_assets=[make_action(1, 0)],
    )
    assert scores() == {1: None}
    append_rows(
        source,
        "member_posts",
        [make_action(2, 0, post_type="POST", loaded_at=datetime(2025, 6, 1))],
    )
    assert scores() == {1: 0, 2: 100}
    assert scores(settings=TenantSettings(engagement_weights={"ugc": 1})) == {
        1: 100,
        2: 0,
    }


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.incremental_rfm_merge, "customer_totals"),
        (jobs.latest_order_merge, "current_orders"),
        (streaming.stream_rfm_upsert, "customer_stream/totals"),
        (streaming.stream_lapse_alerts, "lapse_stream/31_days/spans"),
        (streaming.stream_engagement_scores, "score_stream/2025-06-30/scores"),
    ],
)
def test_merging_ten_rows_into_a_large_table_writes_ten_rows(
    spark, tmp_path, output, job, table
):
    source = write_warehouse(
        tmp_path, member_profiles=[{"id": key} for key in range(20_000)]
    )
    folders = []
    for keys in (range(20_000), range(0, 20_000, 2000)):
        append_rows(
            source, "shop_orders", [make_order(key, key, "2025-01-01") for key in keys]
        )
        append_rows(source, "post_assets", [make_action(key, 0) for key in keys])
        job(spark, source, output=output)
        folders.append(list(StoredTable(spark, f"{output}/{table}").folders.values()))
    *kept, added = folders[1]
    assert kept == folders[0]
    assert spark.read.parquet(added).count() == 10
    assert StoredTable(spark, f"{output}/{table}").read().count() == 20_000


def test_a_merge_needs_only_the_new_load(spark, tmp_path, output):
    loads = {
        datetime(2025, 1, 10): [
            make_order(1, 1, "2025-01-10"),
            make_order(2, 2, "2025-01-10"),
        ],
        datetime(2025, 2, 1): [
            make_order(3, 2, "2025-01-01"),
            make_order(4, None, "2025-01-31"),
        ],
    }
    for time, orders in loads.items():
        source = write_warehouse(
            tmp_path / f"{time:%m}",
            shop_orders=[row | {"loaded_at": time} for row in orders],
        )
        metrics = jobs.incremental_rfm_merge(spark, source, output=output)
    figures = metrics.select(
        "profile_id", "frequency", "recency_days", "lifespan", "last_batch"
    )
    assert sorted(collect_rows(figures)) == [(1, 1, 21, 21, 1), (2, 2, 21, 30, 2)]


def test_a_cut_beyond_the_data_does_not_hide_later_loads(spark, tmp_path, output):
    for day in (1, 2):
        append_rows(
            tmp_path,
            "shop_orders",
            [make_order(day, 1, None, loaded_at=datetime(2025, 1, day))],
        )
        metrics = jobs.incremental_rfm_merge(
            spark, str(tmp_path), output=output, load_cuts=[date(2025, 6, 1)]
        )
    assert collect_rows(metrics.select("frequency")) == [(2,)]


def test_a_daily_refresh_waits_for_a_table_whose_load_lags(spark, tmp_path, output):
    source = write_warehouse(
        tmp_path,
        member_profiles=[{"id": 1}, {"id": 2}],
        post_assets=[make_action(1, 0)],
    )
    jobs.incremental_engagement_refresh(spark, source, output=output)
    append_rows(source, "member_likes", [make_action(2, 0, external_type="POST")])
    changes = jobs.incremental_engagement_refresh(
        spark, source, output=output, as_of=date(2025, 7, 1)
    )
    assert dict(collect_rows(changes.select("profile_id", "ces_score"))) == {
        1: 100,
        2: 0,
    }


def test_order_versions_can_be_merged_newest_first(spark, awkward_data, output):
    orders = read_orders(Catalog(spark, awkward_data), "loaded_at").filter(
        "id IS NOT NULL"
    )
    table = StoredTable(spark, output)
    recent = "loaded_at >= '2025-06-20'"
    for batch in (
        f"{recent} AND price > 9",
        f"{recent} AND price <= 9",
        f"NOT {recent}",
    ):
        merge_by_key(
            table,
            orders.filter(batch).selectExpr("*", "1L AS versions"),
            ["id"],
            latest_versions,
        )
    assert_matches_definition(table.read(), awkward_data, "latest_order_merge")


def test_a_refresh_drops_expired_actions_and_credits_late_entries(
    spark, tmp_path, output
):
    early = {"loaded_at": datetime(2025, 6, 1)}
    comments = [
        make_action(1, 85, external_id=7, **early),
        make_action(2, 40, external_id=7, **early),
    ]
    source = write_warehouse(
        tmp_path, member_profiles=[{"id": 1}, {"id": 2}], member_comments=comments
    )
    assert jobs.incremental_engagement_refresh(spark, source, output=output).isEmpty()
    append_rows(source, "contest_entries", [{"id": 7}])
    changes = jobs.incremental_engagement_refresh(
        spark, source, output=output, as_of=date(2025, 7, 7)
    )
    assert collect_rows(changes) == [(2, None, "Not Active", None, "Very Low")]
    assert collect_rows(
        StoredTable(spark, f"{output}/action_window").read().select("profile_id")
    ) == [(2,)]


def test_no_order_row_is_lost_between_a_table_and_its_quarantine(
    spark, awkward_data, output
):
    total = Catalog(spark, awkward_data).read("shop_orders").count()
    quarantined = jobs.order_quarantine(spark, awkward_data, output=output)
    accepted = read_accepted_orders(spark, output)
    assert accepted.dropna().count() + quarantined.count() == total
    (merged,) = (
        jobs.latest_order_merge(spark, awkward_data, output=output)
        .groupBy()
        .sum("versions")
        .first()
    )
    assert (
        merged + StoredTable(spark, f"{output}/unnumbered_orders").read().count()
        == total
    )
