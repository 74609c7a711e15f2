"""Backfill history tables with point-in-time results of the daily job at past month ends."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from patronlens.errors import BatchError
from patronlens.operators.engagement import SCORE_COLUMNS
from patronlens.operators.history import (
    build_engagement_snapshots,
    merge_spells,
    snapshots_to_intervals,
)
from patronlens.plans.inputs import read_community, read_snapshots
from patronlens.scratch import resolve_output_dir, scratch_scope
from patronlens.settings import (
    DEFAULT_SETTINGS,
    TenantSettings,
    month_ends,
    resolve_reporting_date,
)
from patronlens.sinks import StoredTable, merge_all
from patronlens.sources import Catalog, Source

SNAPSHOT_COLUMNS = (
    "as_of",
    "profile_id",
    "frequency",
    "total_revenue",
    "recency_days",
    "lifespan",
    "audience_type",
    "macro_segment",
    "name_of_segment",
    "predicted_cltv",
)

# Each merge rewrites the spells table, so a backlog is merged in batches of several months.
SNAPSHOTS_PER_MERGE = 6


def segment_backfill(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    settings: TenantSettings = DEFAULT_SETTINGS,
    as_of: date | None = None,
    months: int = 12,
    resume: bool = False,
) -> DataFrame:
    """Backfill every customer's metrics and segment for the last ``months`` month ends.

    Each snapshot includes only orders up to its date. Only these date partitions are overwritten,
    and with ``resume`` only missing ones are computed. Returns the full history.
    """
    as_of = resolve_reporting_date(as_of)

    def build_snapshots(dates: Sequence[date]) -> DataFrame:
        return read_snapshots(Catalog(spark, source), dates, settings).select(
            *SNAPSHOT_COLUMNS
        )

    history = StoredTable(spark, f"{resolve_output_dir(spark, output)}/segment_history")
    return _backfill_snapshots(
        history, build_snapshots, month_ends(as_of, months), resume
    )


def engagement_backfill(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    settings: TenantSettings = DEFAULT_SETTINGS,
    as_of: date | None = None,
    months: int = 4,
    resume: bool = False,
) -> DataFrame:
    """Backfill every member's engagement score for the last ``months`` month ends.

    Unlike the daily score, a snapshot excludes events after its date. Only these date partitions are
    overwritten, and with ``resume`` only missing ones are computed. Returns the full history.
    """
    as_of = resolve_reporting_date(as_of)

    def build_snapshots(dates: Sequence[date]) -> DataFrame:
        scores_df = build_engagement_snapshots(
            read_community(Catalog(spark, source)), dates, settings
        )
        return scores_df.select("as_of", *SCORE_COLUMNS)

    history = StoredTable(
        spark, f"{resolve_output_dir(spark, output)}/engagement_history"
    )
    return _backfill_snapshots(
        history, build_snapshots, month_ends(as_of, months), resume
    )


def segment_spells(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    settings: TenantSettings = DEFAULT_SETTINGS,
    as_of: date | None = None,
    months: int = 12,
) -> DataFrame:
    """Maintain an SCD Type 2 history of each customer's segment and audience.

    Each row is a spell of consecutive months with the same labels. New month-end snapshots are merged
    in: a label change closes the current spell and opens another. Reruns for the same months are
    idempotent. Returns all spells.
    """
    as_of = resolve_reporting_date(as_of)
    spells = StoredTable(spark, f"{resolve_output_dir(spark, output)}/segment_spells")
    requested_dates = month_ends(as_of, months)
    first_date = spells.progress.get("first", str(requested_dates[0]))
    last_date = spells.progress.get("last", "")
    pending_dates = [
        day for day in requested_dates if not first_date <= str(day) <= last_date
    ]
    if not pending_dates:
        return spells.read()
    if spells.exists and str(month_ends(pending_dates[0], 2)[0]) != last_date:
        raise BatchError(
            f"the snapshot of {pending_dates[0]} does not follow the last one merged, {last_date}"
        )
    with scratch_scope():
        snapshots_df = read_snapshots(Catalog(spark, source), pending_dates, settings)
        for start in range(0, len(pending_dates), SNAPSHOTS_PER_MERGE):
            batch_dates = pending_dates[start : start + SNAPSHOTS_PER_MERGE]
            intervals_df = snapshots_to_intervals(
                snapshots_df.filter(col("as_of").isin(batch_dates))
            )
            merge_all(
                spells,
                intervals_df,
                merge_spells,
                progress={"first": first_date, "last": str(batch_dates[-1])},
            )
    return spells.read()


def _backfill_snapshots(
    history: StoredTable,
    build_snapshots: Callable[[Sequence[date]], DataFrame],
    dates: Sequence[date],
    resume: bool,
) -> DataFrame:
    pending_dates = [
        day for day in dates if not (resume and str(day) in history.folders)
    ]
    if pending_dates:
        with scratch_scope():
            history.replace_parts(
                build_snapshots(pending_dates), "as_of", pending_dates
            )
    return history.read()
