"""Query plans. Each takes a SparkSession and the source tables, and returns a DataFrame."""

from patronlens.plans.attribution import order_attribution
from patronlens.plans.campaigns import (
    campaign_holdout,
    fading_members,
    upcoming_lapses,
    vip_candidates,
)
from patronlens.plans.community_reports import (
    approx_active_members,
    contest_entry_comments,
    engaged_non_buyers,
    engagement_drivers,
    event_kind_summary,
    rolling_active_members,
)
from patronlens.plans.customer_reports import (
    cohort_retention,
    revenue_deciles,
    rfm_grid,
    segment_change_feed,
    segment_summary,
)
from patronlens.plans.customers import (
    approx_rfm_thresholds,
    audience_types,
    cleaned_customer_segments,
    customer_personas,
    customer_segments,
    lifetime_values,
    macro_segments,
    orders_typed,
    rfm_metrics,
    rfm_thresholds,
    rfm_tiers,
    tier_bounds,
    trial_order_limit,
)
from patronlens.plans.engagement import (
    engagement_events,
    engagement_ranking,
    engagement_scores,
    raw_engagement_scores,
    scored_events,
)
from patronlens.plans.quality import (
    activity_bursts,
    approx_heavy_profiles,
    event_exclusion_report,
    repeated_row_impact,
    source_audit,
    tier_range_mismatches,
)
from patronlens.plans.referrals import referral_network_value, referral_roots
from patronlens.plans.tenants import (
    approx_tenant_tiers,
    persona_rollup,
    tenant_config_validation,
    tenant_engagement_scores,
    tenant_event_weights,
    winback_targets,
)
from patronlens.plans.trends import (
    engagement_purchase_lift,
    lifetime_value_backtest,
    revenue_by_prior_segment,
    segment_transitions,
)
from patronlens.plans.tuning import (
    percentile_sweep,
    purchase_cycle_estimate,
    rfm_tiers_override,
    scale_what_if,
    second_order_curve,
    weight_what_if,
)

__all__ = [
    "activity_bursts",
    "approx_active_members",
    "approx_heavy_profiles",
    "approx_rfm_thresholds",
    "approx_tenant_tiers",
    "audience_types",
    "campaign_holdout",
    "cleaned_customer_segments",
    "cohort_retention",
    "contest_entry_comments",
    "customer_personas",
    "customer_segments",
    "engaged_non_buyers",
    "engagement_drivers",
    "engagement_events",
    "engagement_purchase_lift",
    "engagement_ranking",
    "engagement_scores",
    "event_exclusion_report",
    "event_kind_summary",
    "fading_members",
    "lifetime_value_backtest",
    "lifetime_values",
    "macro_segments",
    "order_attribution",
    "orders_typed",
    "percentile_sweep",
    "persona_rollup",
    "purchase_cycle_estimate",
    "raw_engagement_scores",
    "referral_network_value",
    "referral_roots",
    "repeated_row_impact",
    "revenue_by_prior_segment",
    "revenue_deciles",
    "rfm_grid",
    "rfm_metrics",
    "rfm_thresholds",
    "rfm_tiers",
    "rfm_tiers_override",
    "rolling_active_members",
    "scale_what_if",
    "scored_events",
    "second_order_curve",
    "segment_change_feed",
    "segment_summary",
    "segment_transitions",
    "source_audit",
    "tenant_config_validation",
    "tenant_engagement_scores",
    "tenant_event_weights",
    "tier_bounds",
    "tier_range_mismatches",
    "trial_order_limit",
    "upcoming_lapses",
    "vip_candidates",
    "weight_what_if",
    "winback_targets",
]
