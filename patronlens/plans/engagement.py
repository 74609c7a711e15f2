"""The 90-day community engagement score and its intermediate steps."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, desc, lit

from patronlens.functions import scoring
from patronlens.operators.engagement import (
    with_event_metadata,
    score_members,
    aggregate_events,
    with_weights,
)
from patronlens.operators.events import explode_occurrences, window_start
from patronlens.operators.joins import join_group_summary, lookup_join
from patronlens.operators.ordering import with_global_position
from patronlens.plans.inputs import read_community
from patronlens.scratch import materialize
from patronlens.settings import DEFAULT_SETTINGS, TenantSettings, resolve_reporting_date
from patronlens.sources import Catalog, Source

EVENT_COLUMNS = ("profile_id", "event_date", "event_name", "base_weight")


def engagement_scores(
    spark: SparkSession,
    source: Source,
    *,
    settings: TenantSettings = DEFAULT_SETTINGS,
    as_of: date | None = None,
) -> DataFrame:
    """Return each active member's engagement score (0 to 100) and level, highest score first.

    Scores are min-max normalized across members. If all raw scores are equal, the normalized
    score is null and the level is Very Low.
    """
    as_of = resolve_reporting_date(as_of)
    scores = score_members(read_community(Catalog(spark, source)), settings, as_of)
    return scores.select("profile_id", "ces_score", "engagement_level").orderBy(
        desc("ces_score"), "profile_id"
    )


def engagement_events(
    spark: SparkSession,
    source: Source,
    *,
    settings: TenantSettings = DEFAULT_SETTINGS,
    as_of: date | None = None,
) -> DataFrame:
    """Return one row per weighted member event, from 90 days before ``as_of`` onwards."""
    as_of = resolve_reporting_date(as_of)
    community = read_community(Catalog(spark, source))
    events = lookup_join(
        community.events(since=window_start(as_of)), community.members(), ["profile_id"]
    )
    return explode_occurrences(with_event_metadata(events, settings)).select(
        *EVENT_COLUMNS
    )


def scored_events(
    spark: SparkSession,
    source: Source,
    *,
    settings: TenantSettings = DEFAULT_SETTINGS,
    as_of: date | None = None,
) -> DataFrame:
    """Return each event's score, age, count per member and kind, and recency and frequency multipliers."""
    as_of = resolve_reporting_date(as_of)
    community = read_community(Catalog(spark, source))
    events = community.events(since=window_start(as_of))
    # Join to the counts instead of using a window, so a hot key's rows can be spread across tasks.
    event_counts = materialize(
        aggregate_events(events, as_of)
        .join(community.members(), "profile_id")
        .drop("recency_tenths")
    )
    weighted_events = with_weights(
        lookup_join(events, event_counts, ["profile_id", "kind"], key_size="events"),
        settings,
    )

    days_since = datediff(lit(as_of), "event_date")
    recency = scoring.recency_tenths(days_since)
    frequency = scoring.frequency_tenths(col("events"))
    scored = with_event_metadata(weighted_events, settings).select(
        *EVENT_COLUMNS,
        days_since.alias("days_since"),
        (recency / 10).alias("recency_mult"),
        col("events").alias("event_frequency"),
        (frequency / 10).alias("frequency_mult"),
        scoring.kind_score(recency * frequency).alias("event_score"),
        "occurrences",
    )
    return explode_occurrences(scored)


def raw_engagement_scores(
    spark: SparkSession,
    source: Source,
    *,
    settings: TenantSettings = DEFAULT_SETTINGS,
    as_of: date | None = None,
) -> DataFrame:
    """Return each active member's total event score, with the global min and max used to normalize it."""
    as_of = resolve_reporting_date(as_of)
    return score_members(
        read_community(Catalog(spark, source)), settings, as_of
    ).select(
        "profile_id",
        "event_count",
        "raw_score",
        col("lowest").alias("min_score"),
        col("highest").alias("max_score"),
        "scaled_score",
    )


def engagement_ranking(
    spark: SparkSession,
    source: Source,
    *,
    settings: TenantSettings = DEFAULT_SETTINGS,
    as_of: date | None = None,
) -> DataFrame:
    """Rank active members by score. Ties share a ``score_rank``, while ``list_position`` is unique."""
    as_of = resolve_reporting_date(as_of)
    scores = score_members(read_community(Catalog(spark, source)), settings, as_of)
    leaderboard = with_global_position(
        scores.select("profile_id", "ces_score"), desc("ces_score"), "profile_id"
    )
    leaderboard = leaderboard.selectExpr(
        "*", "position + 1 AS list_position", "coalesce(ces_score, -1) AS tie"
    )
    ranks = leaderboard.groupBy("tie").agg(F.min("list_position").alias("score_rank"))
    return join_group_summary(leaderboard, ranks, ["tie"]).select(
        "profile_id", "ces_score", "score_rank", "list_position"
    )
