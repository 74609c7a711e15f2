"""Jobs that write the customer view and history, partitioned by tenant so that each can be rerun independently."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws

from patronlens.operators.engagement import SCORE_COLUMNS
from patronlens.operators.segments import VIEW_COLUMNS
from patronlens.plans.tenants import TenantRun
from patronlens.scratch import resolve_output_dir, scratch_scope
from patronlens.session import run_concurrently
from patronlens.settings import month_ends, resolve_reporting_date
from patronlens.sinks import StoredTable
from patronlens.sources import Catalog, Source

log = logging.getLogger(__name__)

SNAPSHOT_COLUMNS = (
    *(
        "as_of",
        "tenant_id",
        "profile_id",
        "frequency",
        "total_revenue",
        "recency_days",
        "lifespan",
    ),
    *(
        "audience_type",
        "f_tier",
        "m_tier",
        "r_tier",
        "macro_segment",
        "name_of_segment",
        "predicted_cltv",
    ),
)


def tenant_segments(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    as_of: date | None = None,
    tenants: Sequence[str] | None = None,
) -> DataFrame:
    """Write the full customer view for all tenants, using each tenant's settings.

    Passing ``tenants`` overwrites only their partitions and leaves the others untouched. A tenant
    with missing or invalid settings does not fail the job: it is recorded, with the reason, in
    ``skipped_tenants``. Returns the stored view.
    """
    as_of = resolve_reporting_date(as_of)
    output = resolve_output_dir(spark, output)
    segments_table = StoredTable(spark, f"{output}/tenant_segments")
    skipped_table = StoredTable(spark, f"{output}/skipped_tenants")
    with scratch_scope():
        run = TenantRun(Catalog(spark, source), tenants)
        view, _ = run_concurrently(
            spark,
            lambda: run.view(as_of),
            lambda: _log_skipped_tenants(run, skipped_table),
        )
        # Rebalancing gives a small tenant one file and splits a large one over many tasks.
        rebalanced_df = view.select("tenant_id", *VIEW_COLUMNS).hint(
            "rebalance", "tenant_id"
        )
        segments_table.replace_parts(rebalanced_df, "tenant_id", tenants)
    return segments_table.read()


def tenant_segment_backfill(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    as_of: date | None = None,
    months: int = 12,
    tenants: Sequence[str] | None = None,
    resume: bool = False,
) -> DataFrame:
    """Backfill customer snapshots for the last ``months`` month ends, using each tenant's current settings.

    Only the partitions for these dates, restricted to ``tenants`` if given, are overwritten, in a single commit.
    With ``resume``, dates already backfilled for all tenants are skipped. Skipped tenants are recorded in
    ``skipped_tenants`` with the reason. Returns the full history.
    """

    def build_snapshots(run: TenantRun, dates: Sequence[date]) -> DataFrame:
        return run.snapshots(dates).select(*SNAPSHOT_COLUMNS)

    dates = month_ends(resolve_reporting_date(as_of), months)
    return _backfill_tenant_snapshots(
        Catalog(spark, source),
        output,
        "tenant_history",
        build_snapshots,
        dates,
        tenants,
        resume,
    )


def tenant_engagement_backfill(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    as_of: date | None = None,
    months: int = 4,
    tenants: Sequence[str] | None = None,
    resume: bool = False,
) -> DataFrame:
    """Backfill engagement scores for the last ``months`` month ends, using each tenant's current weights.

    Each snapshot excludes events dated after it, and is scaled per tenant and date. ``tenants``,
    ``resume`` and skipped tenants behave as in ``tenant_segment_backfill``. Returns the full history.
    """

    def build_snapshots(run: TenantRun, dates: Sequence[date]) -> DataFrame:
        return run.score_snapshots(dates).select("as_of", "tenant_id", *SCORE_COLUMNS)

    dates = month_ends(resolve_reporting_date(as_of), months)
    return _backfill_tenant_snapshots(
        Catalog(spark, source),
        output,
        "tenant_engagement_history",
        build_snapshots,
        dates,
        tenants,
        resume,
    )


def _backfill_tenant_snapshots(
    catalog: Catalog,
    output: str | None,
    table: str,
    build_snapshots: Callable[[TenantRun, Sequence[date]], DataFrame],
    requested_dates: Sequence[date],
    tenants: Sequence[str] | None,
    resume: bool,
) -> DataFrame:
    """Write snapshots partitioned by date and tenant, so that each can be overwritten independently."""
    spark = catalog.spark
    output = resolve_output_dir(catalog.spark, output)
    history_table = StoredTable(spark, f"{output}/{table}")
    skipped_table = StoredTable(spark, f"{output}/skipped_tenants")
    completed_dates = set(history_table.progress.get("dates", []))
    pending_dates = [
        day for day in requested_dates if not (resume and str(day) in completed_dates)
    ]
    if not pending_dates:
        return history_table.read()
    if tenants is None:
        partitions_to_replace = [
            partition
            for partition in history_table.folders
            if date.fromisoformat(partition.partition("/")[0]) in pending_dates
        ]
        completed_dates |= set(map(str, pending_dates))
    else:
        partitions_to_replace = [
            f"{day}/{tenant}" for day in pending_dates for tenant in tenants
        ]
    with scratch_scope():
        run = TenantRun(catalog, tenants)
        snapshots, _ = run_concurrently(
            spark,
            lambda: build_snapshots(run, pending_dates),
            lambda: _log_skipped_tenants(run, skipped_table),
        )
        rebalanced_df = snapshots.hint("rebalance", "as_of", "tenant_id")
        partition_key = concat_ws("/", "as_of", "tenant_id")
        history_table.replace_parts(
            rebalanced_df,
            partition_key,
            partitions_to_replace,
            progress={"dates": sorted(completed_dates)},
        )
    return history_table.read()


def _log_skipped_tenants(run: TenantRun, skipped_table: StoredTable) -> None:
    skipped_df = run.skipped()
    skipped_table.replace(
        skipped_table.read().filter(~run.is_included).unionByName(skipped_df)
        if skipped_table.exists
        else skipped_df
    )
    for reason, n_tenants in skipped_table.read().groupBy("reason").count().collect():
        log.warning("%d tenant(s) skipped: %s", n_tenants, reason)
