"""Audiences for campaigns that run ahead of a label change, and holdout groups to measure them."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    conv,
    expr,
    greatest,
    left,
    lit,
    md5,
    when,
)

from patronlens.errors import SettingsError
from patronlens.functions import rules, scoring
from patronlens.operators.engagement import (
    normalize_scores,
    event_count_aggregates,
    aggregate_events,
    weighted_score,
    with_weights,
)
from patronlens.operators.events import window_start
from patronlens.operators.ordering import with_global_position
from patronlens.operators.segments import (
    with_audience,
    with_cutoffs,
    with_lifetime_value,
    with_order_labels,
)
from patronlens.plans.inputs import read_community, read_customers
from patronlens.plans.tenants import TenantRun
from patronlens.settings import DEFAULT_SETTINGS, TenantSettings, resolve_reporting_date
from patronlens.sources import Catalog, Source


def vip_candidates(
    spark: SparkSession, source: Source, *, settings: TenantSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return customers who would become VIP with one more order at their average order value.

    ``revenue_short`` is the minimum order value needed to reach the current cutoff.
    """
    customers = with_order_labels(
        with_cutoffs(read_customers(Catalog(spark, source), settings))
    )
    shortfall = greatest(
        coalesce("revenue_high_override", "total_revenue_high") - col("total_revenue"),
        lit(0.0),
    )
    candidates = customers.withColumn("revenue_short", shortfall).filter(
        "macro_segment <> 'VIP' AND frequency + 1 >= vip_purchase_min AND aov >= revenue_short"
    )
    return candidates.select(
        "profile_id",
        "macro_segment",
        "audience_type",
        "frequency",
        "aov",
        "revenue_short",
    )


def upcoming_lapses(spark: SparkSession, source: Source, *, days: int = 7) -> DataFrame:
    """Return customers across all tenants who become Inactive within ``days`` unless they reorder.

    ``value_at_stake`` is the predicted lifetime value that would be lost to the churn penalty.
    Customers without a dated order never lapse.
    """
    customers = with_lifetime_value(
        with_audience(TenantRun(Catalog(spark, source)).metrics())
    )
    dated = customers.filter("last_purchase_date IS NOT NULL")
    lapsing = dated.filter(
        col("expected_cycle_days").between(
            col("recency_days"), col("recency_days") + days - 1
        )
    )
    return lapsing.select(
        "tenant_id",
        "profile_id",
        "audience_type",
        expr("expected_cycle_days - recency_days + 1").alias("days_left"),
        (col("predicted_cltv") * (1 - rules.RETENTION_AFTER_ONE_CYCLE)).alias(
            "value_at_stake"
        ),
    )


def fading_members(
    spark: SparkSession,
    source: Source,
    *,
    settings: TenantSettings = DEFAULT_SETTINGS,
    as_of: date | None = None,
    days: int = 14,
) -> DataFrame:
    """Return members whose engagement level drops within ``days`` if they have no new activity.

    Scores are projected by aging events by ``days``, then normalized against the current score range.
    """
    as_of = resolve_reporting_date(as_of)
    community = read_community(Catalog(spark, source))
    projection_date = as_of + timedelta(days=days)
    remaining_occurrences = when(
        col("event_date") >= window_start(projection_date), col("occurrences")
    )
    event_counts = aggregate_events(
        community.events(since=window_start(as_of)),
        as_of,
        **event_count_aggregates(projection_date, remaining_occurrences, "later_"),
    )
    by_member = with_weights(
        event_counts.join(community.members(), "profile_id"), settings
    ).groupBy("profile_id")
    raw_scores = by_member.agg(
        weighted_score().alias("score"), weighted_score("later_").alias("later_score")
    )
    level = scoring.engagement_level(col("later_score"), col("lowest"), col("highest"))
    projected_level = when(col("later_score").isNull(), scoring.NOT_ACTIVE).otherwise(
        level
    )
    levels = normalize_scores(raw_scores).select(
        "profile_id",
        "ces_score",
        "engagement_level",
        projected_level.alias("later_level"),
    )
    return levels.filter(
        scoring.level_rank(col("later_level"))
        < scoring.level_rank(col("engagement_level"))
    )


def campaign_holdout(
    spark: SparkSession,
    source: Source,
    *,
    settings: TenantSettings = DEFAULT_SETTINGS,
    campaign: str = "default",
    one_in: int = 10,
) -> DataFrame:
    """Return all customers, flagging those held out as the campaign's control group.

    Customers are sorted by segment, audience and revenue, and one is sampled per block of ``one_in`` rows.
    Unlike simple random sampling, this keeps the control group representative even in small strata such
    as VIPs. Sampling is seeded by the campaign name and is deterministic for the same name and customers.
    """
    if one_in < 2:
        raise SettingsError("one_in", "must be at least 2")
    sort_columns = ("macro_segment", "audience_type", "total_revenue")
    customers = with_order_labels(
        with_cutoffs(read_customers(Catalog(spark, source), settings))
    )
    ranked = with_global_position(
        customers.select("profile_id", *sort_columns), *sort_columns, "profile_id"
    )
    block = expr(f"position DIV {one_in}")
    block_hash = conv(
        left(md5(concat_ws("/", lit(campaign), block)), lit(12)), 16, 10
    ).cast("bigint")
    is_control = col("position") % one_in == block_hash % one_in
    return ranked.select(
        "profile_id",
        *sort_columns,
        block.alias("block"),
        is_control.alias("is_control"),
    )
