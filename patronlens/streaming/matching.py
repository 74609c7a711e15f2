"""Streaming deduplication and joins over unbounded history.

A state store would have to hold a second copy of the entire source on executor disks. History is kept
in append-only tables instead, which are compacted in key order. Each batch reads only the files that
contain its keys and shuffles only the matching rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from patronlens.functions.times import start_of_day
from patronlens.operators.events import count_entries, explode_occurrences, window_start
from patronlens.operators.frames import union_all
from patronlens.operators.joins import lookup_join
from patronlens.plans.inputs import read_members
from patronlens.scratch import materialize, resolve_output_dir
from patronlens.settings import resolve_reporting_date
from patronlens.sinks import StoredTable, rows_concerning
from patronlens.sources import Catalog, Source
from patronlens.streaming.runner import run_stream


def stream_activity_dedup(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate the activity stream into a table, regardless of how late duplicates arrive."""
    stream_dir = f"{resolve_output_dir(spark, output)}/activity_stream"
    table = StoredTable(spark, f"{stream_dir}/activities")

    def append_new_activities(activities: DataFrame, batch_id: int) -> None:
        new_activities = activities.distinct()
        if table.exists:
            new_activities = materialize(new_activities)
            new_activities = new_activities.subtract(
                rows_concerning(new_activities, table, ["id"])
            )
        table.append(new_activities, order=new_activities.columns, batch=batch_id)

    stream = Catalog(spark, source).stream(
        "profile_activities", "id", "profile_id", "type", "created_at"
    )
    run_stream(stream, stream_dir, append_new_activities, interval)
    return table.read()


def stream_contest_comments(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    as_of: date | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Join the member comment and contest entry streams, regardless of arrival order.

    A match is written by the batch in which its second side arrives. Comments created before the start
    of the ``as_of`` window are excluded.
    """
    as_of = resolve_reporting_date(as_of)
    catalog = Catalog(spark, source)
    stream_dir = f"{resolve_output_dir(spark, output)}/contest_stream"
    members = read_members(catalog)
    credits_table = StoredTable(spark, f"{stream_dir}/credits")
    seen_comments = StoredTable(spark, f"{stream_dir}/comments")
    seen_entries = StoredTable(spark, f"{stream_dir}/entries")

    def append_credits(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        entries = count_entries(batch_df.filter("entry_id IS NULL"))
        comments = materialize(
            lookup_join(
                batch_df.filter("entry_id IS NOT NULL"), members, ["profile_id"]
            )
        )
        join_inputs = [(comments, entries)]
        if seen_entries.exists:
            join_inputs.append(
                (comments, rows_concerning(comments, seen_entries, ["entry_id"]))
            )
            join_inputs.append(
                (rows_concerning(entries, seen_comments, ["entry_id"]), entries)
            )
        matches = union_all(lookup_join(*pair, ["entry_id"]) for pair in join_inputs)
        new_credits = explode_occurrences(
            matches.withColumnRenamed("entry_rows", "occurrences")
        )
        # Commit the credits first so a replayed batch does not match its own rows in the history tables.
        credits_table.append(
            new_credits.selectExpr(
                "id AS comment_id", "entry_id", "profile_id", "event_date"
            ),
            batch=batch_id,
        )
        seen_comments.append(comments, order=["entry_id", "id"], batch=batch_id)
        seen_entries.append(entries, order=["entry_id"], batch=batch_id)

    comment_stream = (
        catalog.stream(
            "member_comments", "id", "profile_id", "external_id", "created_at"
        )
        .filter(
            col("external_id").isNotNull()
            & (col("created_at") >= start_of_day(window_start(as_of)))
        )
        .selectExpr(
            "id",
            "profile_id",
            "external_id AS entry_id",
            "CAST(created_at AS date) AS event_date",
        )
    )
    # After the union, contest entries are the rows where every column except id is null.
    combined_stream = comment_stream.unionByName(
        catalog.stream("contest_entries", "id"), allowMissingColumns=True
    )
    run_stream(combined_stream, stream_dir, append_credits, interval)
    return credits_table.read()
