"""Purge or anonymise the data of members whose profiles have been deleted."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from patronlens.errors import BatchError
from patronlens.event_kinds import ACTION_TABLES
from patronlens.operators.frames import create_small_df
from patronlens.operators.joins import lookup_join
from patronlens.scratch import materialize, resolve_output_dir, scratch_scope
from patronlens.session import run_concurrently
from patronlens.sinks import StoredTable
from patronlens.sources import Catalog, Source

# Revenue and other members' comments depend on these tables, so keep the rows and null out these columns.
ANONYMISED_COLUMNS = {
    "shop_orders": ("profile_id", "note"),
    "contest_entries": ("profile_id",),
}
PURGED_TABLES = (*ANONYMISED_COLUMNS, *ACTION_TABLES, "stored_segments")

_REPORT_SCHEMA = "source_table string, deleted_members bigint, purged_rows bigint, rows_after bigint, null_profile_rows bigint"


def deleted_member_purge(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Write copies of the tables under ``purged`` with every orphaned ``profile_id`` removed.

    Deleted members' orders and contest entries are anonymised, and their other rows are dropped. The sources
    are not modified. Each copy is committed atomically and then validated, so an interrupted job is safe to rerun.
    Returns a per-table report of deleted members, purged rows and remaining rows.
    """
    catalog = Catalog(spark, source)
    folder = f"{resolve_output_dir(spark, output)}/purged"
    catalog.open(["member_profiles", *PURGED_TABLES])
    with scratch_scope():
        report_rows = run_concurrently(
            spark,
            *[partial(_purge_table, catalog, table, folder) for table in PURGED_TABLES],
        )
    return create_small_df(spark, report_rows, _REPORT_SCHEMA)


def _purge_table(catalog: Catalog, table: str, folder: str) -> tuple:
    source_df = catalog.read_whole(table)
    target = StoredTable(catalog.spark, f"{folder}/{table}")
    # Few members are deleted, so finding them first avoids shuffling the full rows to filter them.
    deleted_members = materialize(
        _count_rows_by_profile(catalog, source_df).filter("is_deleted")
    )
    flagged_df = lookup_join(
        source_df,
        deleted_members.select("profile_id", "is_deleted"),
        ["profile_id"],
        "left",
    )
    is_retained = deleted_members["is_deleted"].isNull()
    if table in ANONYMISED_COLUMNS:
        purged_df = flagged_df.withColumns(
            {name: when(is_retained, col(name)) for name in ANONYMISED_COLUMNS[table]}
        )
    else:
        purged_df = flagged_df.filter(is_retained)
    target.replace(
        purged_df.drop(deleted_members["is_deleted"]).select(*source_df.columns)
    )

    def build_count_expr(condition: str) -> str:
        return f"coalesce(sum(count) FILTER (WHERE {condition}), 0)"

    stats_df = _count_rows_by_profile(catalog, target.read()).selectExpr(
        *map(build_count_expr, ("is_deleted", "TRUE", "profile_id IS NULL"))
    )
    n_unpurged, *remaining_counts = stats_df.first()
    if n_unpurged:
        raise BatchError(
            f"the purged copy of {table} still has {n_unpurged} rows of deleted members"
        )
    return (
        table,
        *deleted_members.selectExpr("count(*)", build_count_expr("TRUE")).first(),
        *remaining_counts,
    )


def _count_rows_by_profile(catalog: Catalog, df: DataFrame) -> DataFrame:
    """Return the row ``count`` and an ``is_deleted`` flag for each ``profile_id``."""
    profiles = catalog.read("member_profiles", "id")
    counts = (
        df.groupBy("profile_id")
        .count()
        .join(profiles, col("profile_id") == col("id"), "left")
    )
    return counts.selectExpr(
        "profile_id", "count", "profile_id IS NOT NULL AND id IS NULL AS is_deleted"
    )
