"""Jobs that incrementally update a stored result from newly loaded rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from patronlens.errors import BatchError
from patronlens.event_kinds import ACTION_TABLES
from patronlens.functions.columns import sum_columns
from patronlens.functions.scoring import NOT_ACTIVE
from patronlens.jobs.loads import iter_incremental_batches, read_incremental_rows
from patronlens.operators.engagement import (
    SCORE_COLUMNS,
    score_event_counts,
    aggregate_events,
    with_weights,
)
from patronlens.operators.events import (
    action_columns,
    build_action_events,
    filter_actions_by_date,
    build_profile_events,
    union_actions,
    window_start,
)
from patronlens.operators.orders import (
    METRIC_COLUMNS,
    RAW_ORDER_COLUMNS,
    compute_customer_metrics,
    latest_versions,
    merge_totals,
    aggregate_orders,
    parse_orders,
)
from patronlens.plans.inputs import read_community
from patronlens.scratch import resolve_output_dir, scratch_scope
from patronlens.session import run_concurrently
from patronlens.settings import DEFAULT_SETTINGS, TenantSettings, resolve_reporting_date
from patronlens.sinks import StoredTable, merge_all, merge_by_key
from patronlens.sources import SCHEMAS, Catalog, Source


def incremental_rfm_merge(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    load_cuts: Sequence[date] = (),
) -> DataFrame:
    """Merge newly loaded orders into stored customer totals, and return the current metrics.

    Recency is derived at read time rather than stored, so it also updates for customers with no new orders.
    ``last_batch`` is the number of the latest batch containing the customer. ``load_cuts``
    split a large backlog into several batches by load date.
    """
    totals_table = StoredTable(
        spark, f"{resolve_output_dir(spark, output)}/customer_totals"
    )
    for orders, progress in iter_incremental_batches(
        totals_table,
        Catalog(spark, source),
        "shop_orders",
        RAW_ORDER_COLUMNS,
        load_cuts,
    ):
        merge_order_totals(totals_table, parse_orders(orders), progress=progress)
    return compute_customer_metrics(totals_table.read()).select(
        *METRIC_COLUMNS, "last_batch"
    )


def merge_order_totals(
    totals_table: StoredTable, orders: DataFrame, **commit_metadata: object
) -> None:
    """Aggregate parsed orders and merge them into the stored customer totals."""
    batch_totals = aggregate_orders(orders).withColumn(
        "last_batch", lit(totals_table.version + 1)
    )
    merge_by_key(
        totals_table,
        batch_totals,
        ["profile_id"],
        partial(merge_totals, last_batch=F.max("last_batch")),
        **commit_metadata,
    )


def latest_order_merge(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    load_cuts: Sequence[date] = (),
) -> DataFrame:
    """Upsert the latest version of each order, deduplicating resent and edited orders.

    Rows with a null id have no merge key and are quarantined in ``unnumbered_orders``. Returns the
    current orders.
    """
    catalog, output = Catalog(spark, source), resolve_output_dir(spark, output)
    current_table, quarantine_table = (
        StoredTable(spark, f"{output}/{name}")
        for name in ("current_orders", "unnumbered_orders")
    )

    def upsert_orders() -> None:
        for orders, progress in iter_incremental_batches(
            current_table, catalog, "shop_orders", RAW_ORDER_COLUMNS, load_cuts
        ):
            versions = parse_orders(orders.filter("id IS NOT NULL")).selectExpr(
                "*", "1L AS versions"
            )
            merge_by_key(
                current_table, versions, ["id"], latest_versions, progress=progress
            )

    def quarantine_null_id_orders() -> None:
        columns = [name for name in SCHEMAS["shop_orders"] if name != "loaded_at"]
        for orders, progress in iter_incremental_batches(
            quarantine_table, catalog, "shop_orders", columns
        ):
            quarantine_table.append(orders.filter("id IS NULL"), progress=progress)

    catalog.open(["shop_orders"])
    run_concurrently(spark, upsert_orders, quarantine_null_id_orders)
    return current_table.read()


def incremental_engagement_refresh(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    settings: TenantSettings = DEFAULT_SETTINGS,
    as_of: date | None = None,
    days: int = 7,
) -> DataFrame:
    """Refresh engagement scores and return each member's current and previous score.

    The previous score is the latest stored score that is at least ``days`` old. The first run
    also computes it, from the rows that had been loaded by that date.
    """
    catalog = Catalog(spark, source)
    output = resolve_output_dir(spark, output)
    as_of = resolve_reporting_date(as_of)
    scores_table = StoredTable(spark, f"{output}/refreshed_scores")
    baseline_date = as_of - timedelta(days=days)
    if eligible_dates := [
        day
        for day in scores_table.progress.get("dates", [])
        if day <= str(baseline_date)
    ]:
        baseline_scores = scores_table.read([max(eligible_dates)])
    else:
        baseline_scores = refresh_engagement(
            catalog,
            output,
            settings,
            baseline_date,
            loaded_before=baseline_date + timedelta(days=1),
        )
    current_scores = refresh_engagement(catalog, output, settings, as_of)
    previous_scores = baseline_scores.selectExpr(
        "profile_id",
        "ces_score AS previous_score",
        "engagement_level AS previous_level",
    )
    comparison_df = previous_scores.join(
        current_scores.select("profile_id", "ces_score", "engagement_level"),
        "profile_id",
        "full",
    )
    return comparison_df.fillna(NOT_ACTIVE, ["previous_level", "engagement_level"])


def refresh_engagement(
    catalog: Catalog,
    output: str,
    settings: TenantSettings,
    as_of: date,
    loaded_before: date | None = None,
) -> DataFrame:
    """Compute and store the scores for ``as_of`` from the stored window of daily action counts plus newly loaded rows.

    The window is stored before joining to members and contest entries, so that a late-arriving entry or
    a staff change also applies to earlier actions. The latest date can be rescored with new rows or
    different weights, but an earlier date raises ``BatchError``.
    """
    window_table, scores_table = (
        StoredTable(catalog.spark, f"{output}/{name}")
        for name in ("action_window", "refreshed_scores")
    )
    if str(as_of) < window_table.progress.get("as_of", ""):
        raise BatchError(
            f"cannot score {as_of}: the stored window has moved on to {window_table.progress['as_of']}"
        )

    community = read_community(catalog)
    start_date = window_start(as_of)

    def read_new_actions(table: str) -> tuple[DataFrame, dict]:
        return read_incremental_rows(
            catalog,
            table,
            action_columns(table),
            window_table.progress.get(table, {}),
            loaded_before,
        )

    action_dfs, source_progress = zip(
        *run_concurrently(
            catalog.spark, *[partial(read_new_actions, name) for name in ACTION_TABLES]
        ),
        strict=True,
    )
    actions_by_table = dict(zip(ACTION_TABLES, action_dfs, strict=True))
    progress = dict(zip(ACTION_TABLES, source_progress, strict=True), as_of=str(as_of))
    group_keys = ("profile_id", "event_date", "kind", "entry_id")
    new_actions = filter_actions_by_date(
        union_actions(actions_by_table), start_date
    ).select(*group_keys, "occurrences")

    def aggregate_daily_counts(df: DataFrame) -> DataFrame:
        return (
            df.filter(col("event_date") >= start_date)
            .groupBy(*group_keys)
            .agg(*sum_columns("occurrences"))
        )

    if progress != window_table.progress:
        merge_all(window_table, new_actions, aggregate_daily_counts, progress=progress)
    events = build_action_events(window_table.read(), community.entries).unionByName(
        build_profile_events(community.profiles, start_date)
    )
    event_counts = aggregate_events(events, as_of).join(
        community.members(), "profile_id"
    )
    with scratch_scope():
        scores = score_event_counts(with_weights(event_counts, settings)).select(
            lit(as_of).alias("as_of"), *SCORE_COLUMNS
        )
        dates = sorted({*scores_table.progress.get("dates", []), str(as_of)})
        scores_table.replace_parts(scores, "as_of", [as_of], progress={"dates": dates})
    return scores_table.read([as_of])
