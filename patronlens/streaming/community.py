"""Streaming jobs for community activity. Profile and contest entry lookups use a snapshot taken when
the stream starts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, collect_list, inline, lit, struct

from patronlens.event_kinds import ACTION_TABLES
from patronlens.functions.columns import sum_columns
from patronlens.functions.scoring import event_name
from patronlens.operators import engagement, events
from patronlens.operators.joins import lookup_join
from patronlens.plans.inputs import read_community, read_members
from patronlens.scratch import materialize, resolve_output_dir
from patronlens.settings import DEFAULT_SETTINGS, TenantSettings, resolve_reporting_date
from patronlens.sinks import StoredTable, merge_by_key, rows_concerning
from patronlens.sources import Catalog, Source
from patronlens.streaming.runner import run_stream

_TALLY_COLUMNS = ("kind", "events", "recency_tenths")


def stream_engagement_events(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    settings: TenantSettings = DEFAULT_SETTINGS,
    interval: str | None = None,
) -> DataFrame:
    """Union the seven action streams into one table of weighted member events, with no date cutoff."""
    catalog = Catalog(spark, source)
    stream_dir = f"{resolve_output_dir(spark, output)}/event_stream"
    community = read_community(catalog)
    table = StoredTable(spark, f"{stream_dir}/events")

    def append_events(actions: DataFrame, batch_id: int) -> None:
        new_events = events.build_action_events(materialize(actions), community.entries)
        member_events = lookup_join(new_events, community.members(), ["profile_id"])
        weighted_events = events.explode_occurrences(
            engagement.with_event_metadata(member_events, settings)
        )
        columns = (
            "source_table",
            "id AS source_id",
            "profile_id",
            "event_date",
            "event_name",
            "base_weight",
        )
        table.append(weighted_events.selectExpr(*columns), batch=batch_id)

    run_stream(
        events.filter_actions_by_date(_stream_actions(catalog, ACTION_TABLES, "id")),
        stream_dir,
        append_events,
        interval,
    )
    return table.read()


def stream_engagement_scores(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    settings: TenantSettings = DEFAULT_SETTINGS,
    as_of: date | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update the engagement scores for one reporting date from the action streams.

    A new event can raise the multiplier of earlier ones, so each member's event aggregates are stored with
    their raw score, and each batch rescores only the members it contains. A new minimum or maximum rescales
    every score, so normalization is deferred to ``read_streamed_scores``. Restarting with different weights
    rescores all members.
    """
    catalog, output, as_of = (
        Catalog(spark, source),
        resolve_output_dir(spark, output),
        resolve_reporting_date(as_of),
    )
    community = read_community(catalog)
    start_date = events.window_start(as_of)
    stream_dir = f"{output}/score_stream/{as_of}"
    scores_table = StoredTable(spark, f"{stream_dir}/scores")
    aggregate_scores = partial(_aggregate_member_scores, settings=settings)
    weights = {"weights": settings.weights}
    if scores_table.exists and scores_table.progress != weights:
        scores_table.replace(aggregate_scores(scores_table.read()), progress=weights)

    def upsert_members(actions: DataFrame, batch_id: int) -> None:
        new_events = events.build_action_events(materialize(actions), community.entries)
        if not scores_table.exists:
            new_events = new_events.unionByName(
                events.build_profile_events(community.profiles, start_date)
            )
        event_counts = engagement.aggregate_events(new_events, as_of).join(
            community.members(), "profile_id"
        )
        updates = event_counts.select(
            "profile_id", array(struct(*_TALLY_COLUMNS)).alias("tallies")
        )
        merge_by_key(
            scores_table,
            updates,
            ["profile_id"],
            aggregate_scores,
            batch=batch_id,
            progress=weights,
        )

    actions = events.filter_actions_by_date(
        _stream_actions(catalog, ACTION_TABLES), start_date
    ).drop("source_table")
    run_stream(actions, stream_dir, upsert_members, interval)
    return read_streamed_scores(spark, output, as_of)


def read_streamed_scores(
    spark: SparkSession, output: str, as_of: date | None = None
) -> DataFrame:
    """The scores of a day after the latest batch of ``stream_engagement_scores``."""
    raw_scores = (
        StoredTable(
            spark, f"{output}/score_stream/{resolve_reporting_date(as_of)}/scores"
        )
        .read()
        .drop("tallies")
    )
    return (
        engagement.normalize_scores(raw_scores)
        .withColumnRenamed("score", "raw_score")
        .select(*engagement.SCORE_COLUMNS)
    )


def stream_daily_activity(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain exact daily event and distinct member counts per tenant and activity kind.

    Every row increments the event count; a member's first row for a kind and date also increments the
    member count. Previously seen members are stored by date, and each batch looks up only the dates it
    contains, so late-arriving rows update a day's counts without a full recount.
    """
    catalog = Catalog(spark, source)
    stream_dir = f"{resolve_output_dir(spark, output)}/daily_activity_stream"
    counts_table = StoredTable(spark, f"{stream_dir}/counts")
    seen_table = StoredTable(spark, f"{stream_dir}/seen")
    member_keys = ["event_date", "profile_id", "kind"]
    tenant_keys = ["event_date", "tenant_id", "event_name"]
    members = read_members(catalog, "tenant_id")

    def sum_counts(rows: DataFrame) -> DataFrame:
        return rows.groupBy("tenant_id", "event_date", "event_name").agg(
            *sum_columns("event_count", "members")
        )

    def upsert_counts(activities: DataFrame, batch_id: int) -> None:
        daily_counts = materialize(
            activities.groupBy(*member_keys).count().join(members, "profile_id")
        )
        seen_members = (
            rows_concerning(daily_counts, seen_table, member_keys)
            if seen_table.exists
            else daily_counts.select(*member_keys).limit(0)
        )
        flagged_counts = materialize(
            daily_counts.join(
                seen_members.withColumn("is_known", lit(True)), member_keys, "left"
            )
        )
        increments = flagged_counts.selectExpr(
            "*", "count AS event_count", "if(is_known, 0L, 1L) AS members"
        )
        updates = increments.withColumn("event_name", event_name(col("kind")))
        # Commit the counts first so a replayed batch does not treat its own members as already seen.
        merge_by_key(counts_table, updates, tenant_keys, sum_counts, batch=batch_id)
        seen_table.append(
            flagged_counts.filter("is_known IS NULL").select(*member_keys),
            order=member_keys,
            batch=batch_id,
        )

    activities = events.filter_actions_by_date(
        _stream_actions(catalog, ["profile_activities"])
    )
    run_stream(activities.select(*member_keys), stream_dir, upsert_counts, interval)
    return counts_table.read()


def _aggregate_member_scores(rows: DataFrame, settings: TenantSettings) -> DataFrame:
    """Return one row per member, with ``tallies`` merged by event kind and the resulting ``score``."""
    event_counts = engagement.merge_event_counts(
        rows.select("profile_id", inline("tallies"))
    )
    by_member = engagement.with_weights(event_counts, settings).groupBy("profile_id")
    return by_member.agg(
        collect_list(struct(*_TALLY_COLUMNS)).alias("tallies"),
        engagement.weighted_score().alias("score"),
    )


def _stream_actions(
    catalog: Catalog, tables: Sequence[str], *extra_columns: str
) -> DataFrame:
    streams = {
        table: catalog.stream(table, *events.action_columns(table), *extra_columns)
        for table in tables
    }
    return events.union_actions(streams, extra_columns)
