"""Compute engagement scores from events.

All of a member's events of one kind share a weight and frequency multiplier, so scoring only needs
two aggregates per member and kind: the event count and the sum of recency multipliers. Both are
partially aggregated before the shuffle, so highly active members do not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit

from patronlens.functions import scoring
from patronlens.functions.columns import alias_columns, sum_columns
from patronlens.operators.events import Community, window_start
from patronlens.operators.joins import join_group_summary
from patronlens.scratch import materialize
from patronlens.settings import TenantSettings

SCORE_COLUMNS = ("profile_id", "raw_score", "ces_score", "engagement_level")

_RANGE_AGGREGATES = {"lowest": F.min, "highest": F.max}


def event_count_aggregates(
    as_of: date | Column, occurrences: Column, prefix: str = ""
) -> dict[str, Column]:
    """Return the event count and recency sum aggregates. Use a ``prefix`` to compute alternative
    counts of the same events in a single shuffle."""
    recency = scoring.recency_tenths(datediff(lit(as_of), "event_date"))
    return {
        f"{prefix}events": F.sum(occurrences),
        f"{prefix}recency_tenths": F.sum(occurrences * recency),
    }


def aggregate_events(events: DataFrame, as_of: date, **extra_aggs: Column) -> DataFrame:
    """Aggregate event counts and recency per member and kind, along with any ``extra_aggs``."""
    return events.groupBy("profile_id", "kind").agg(
        *alias_columns(event_count_aggregates(as_of, col("occurrences")) | extra_aggs)
    )


def merge_event_counts(event_counts: DataFrame) -> DataFrame:
    return event_counts.groupBy("profile_id", "kind").agg(
        *sum_columns("events", "recency_tenths")
    )


def count_member_events(
    community: Community, as_of: date, *member_columns: str
) -> DataFrame:
    """Aggregate events in the scoring window for ``as_of``, including future-dated events, for members only."""
    event_counts = aggregate_events(community.events(since=window_start(as_of)), as_of)
    return event_counts.join(community.members(*member_columns), "profile_id")


def event_points(prefix: str = "") -> Column:
    """Return the summed recency multipliers times the frequency multiplier, in hundredths."""
    return col(f"{prefix}recency_tenths") * scoring.frequency_tenths(
        col(f"{prefix}events")
    )


def with_weights(df: DataFrame, settings: TenantSettings) -> DataFrame:
    return df.withColumn("weights", scoring.literal_weights(settings.weights))


def weighted_score(prefix: str = "", weights: str = "weights") -> Column:
    """Return an aggregate that sums a group's event points, weighted by the ``weights`` column."""
    return scoring.summed_score(event_points(prefix), weights)


def score_event_counts(event_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each member's weighted score and normalize it within each group. Requires a ``weights`` column."""
    scores = event_counts.groupBy(*by, "profile_id").agg(
        F.sum("events").alias("event_count"), weighted_score().alias("score")
    )
    return normalize_scores(scores, by).withColumn("raw_score", col("score"))


def normalize_scores(
    scores: DataFrame, by: Sequence[str] = (), prefixes: Sequence[str] = ("",)
) -> DataFrame:
    """Min-max scale each ``score`` within its group and assign an engagement level.

    Multiple ``<prefix>score`` columns for the same members are scaled in one pass.
    """
    scores = materialize(scores)
    range_aggs = [
        agg(f"{prefix}score").alias(f"{prefix}{name}")
        for prefix in prefixes
        for name, agg in _RANGE_AGGREGATES.items()
    ]
    columns = {}
    for prefix in prefixes:
        score_and_bounds = [
            col(f"{prefix}{name}") for name in ("score", *_RANGE_AGGREGATES)
        ]
        scaled = scoring.scaled_score(*score_and_bounds)
        columns[f"{prefix}scaled_score"] = scaled
        columns[f"{prefix}ces_score"] = scoring.round_score(scaled)
        columns[f"{prefix}engagement_level"] = scoring.engagement_level(
            *score_and_bounds
        )
    return join_group_summary(
        scores, scores.groupBy(*by).agg(*range_aggs), by
    ).withColumns(columns)


def score_members(
    community: Community, settings: TenantSettings, as_of: date
) -> DataFrame:
    """Return the raw score, scaled score and level of every member with an event in the scoring window."""
    return score_event_counts(
        with_weights(count_member_events(community, as_of), settings)
    )


def with_event_metadata(events: DataFrame, settings: TenantSettings) -> DataFrame:
    """Add each event's ``event_name`` and ``base_weight``."""
    kind = col("kind")
    weights = lit([float(weight) for weight in settings.weights])
    return events.withColumns(
        {"event_name": scoring.event_name(kind), "base_weight": weights[kind]}
    )
