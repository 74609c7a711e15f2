"""Label customers with audience, tiers, segment, lifetime value, persona and the associated bounds.

Settings are passed as columns: literals for a single tenant (``with_settings``) or joined in for
multiple tenants. The same code therefore handles one tenant, all tenants and historical snapshots.
``by`` lists the grouping columns within which customers are compared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, try_divide

from patronlens.functions import rules
from patronlens.functions.scoring import NOT_ACTIVE
from patronlens.operators.joins import join_group_summary
from patronlens.operators.orders import METRIC_COLUMNS
from patronlens.operators.quantiles import approximate_quantiles, exact_quantiles
from patronlens.settings import SETTING_COLUMNS, TenantSettings

TIERED_METRICS = ("frequency", "recency_days", "total_revenue")
TIER_BOUND_COLUMNS = (
    "frequency_min",
    "frequency_max",
    "monetary_min",
    "monetary_max",
    "recency_min",
    "recency_max",
)
BOUND_COLUMNS = (*TIER_BOUND_COLUMNS, "ces_min", "ces_max")
VIEW_COLUMNS = (
    *METRIC_COLUMNS,
    "audience_type",
    "f_tier",
    "m_tier",
    "r_tier",
    "macro_segment",
    "purchase_tier",
    "historical_cltv",
    "aov",
    "predicted_cltv",
    "name_of_segment",
    "ces_score",
    "engagement_level",
    "persona_overlay",
    *BOUND_COLUMNS,
)


def with_settings(customers: DataFrame, settings: TenantSettings) -> DataFrame:
    literals = {
        key: lit(getattr(settings, key)).cast(data_type)
        for key, data_type in SETTING_COLUMNS.items()
    }
    return customers.withColumns(literals)


def compute_tier_cutoffs(
    customers: DataFrame, by: Sequence[str] = (), exact: bool = True
) -> DataFrame:
    """Return one row per group with ``<metric>_low`` and ``<metric>_high`` for the three tiered metrics."""
    levels = {"low": col("bottom_percentile"), "high": col("top_percentile")}
    quantile_fn = exact_quantiles if exact else approximate_quantiles
    return quantile_fn(customers, TIERED_METRICS, levels, by)


def with_cutoffs(
    customers: DataFrame, by: Sequence[str] = (), exact: bool = True
) -> DataFrame:
    return join_group_summary(customers, compute_tier_cutoffs(customers, by, exact), by)


def with_audience(customers: DataFrame) -> DataFrame:
    inputs = map(col, ("frequency", "recency_days", "lifespan", "expected_cycle_days"))
    return customers.withColumn("audience_type", rules.audience_type(*inputs))


def with_tiers(customers: DataFrame) -> DataFrame:
    """Add the RFM tiers and the macro segment. Requires the cutoff columns."""
    frequency = col("frequency")
    revenue_low = coalesce("revenue_low_override", "total_revenue_low")
    revenue_high = coalesce("revenue_high_override", "total_revenue_high")
    tiered = customers.withColumns(
        {
            "f_tier": rules.tier(
                frequency, col("frequency_low"), col("frequency_high")
            ),
            "m_tier": rules.tier(col("total_revenue"), revenue_low, revenue_high),
            "r_tier": rules.recency_tier(
                col("recency_days"), col("recency_days_low"), col("recency_days_high")
            ),
        }
    )
    macro_segment = rules.macro_segment(
        col("m_tier"), col("r_tier"), frequency, col("vip_purchase_min")
    )
    return tiered.withColumn("macro_segment", macro_segment)


def with_segment_name(customers: DataFrame) -> DataFrame:
    purchase_tier = rules.purchase_tier(col("frequency"), col("vip_purchase_min"))
    segment_name = rules.segment_name(
        col("macro_segment"), col("audience_type"), purchase_tier
    )
    return customers.withColumns(
        {"purchase_tier": purchase_tier, "name_of_segment": segment_name}
    )


def with_lifetime_value(customers: DataFrame) -> DataFrame:
    """Add historical CLTV, average order value and predicted CLTV. The last two are null if no order has an id."""
    revenue = col("total_revenue")
    frequency = col("frequency")
    aov = try_divide(revenue, frequency)
    predicted_value = rules.predicted_value(
        aov, frequency, col("lifespan"), col("expected_lifespan_years")
    )
    retention_factor = rules.retention_factor(
        col("recency_days"), col("expected_cycle_days")
    )
    return customers.withColumns(
        {
            "historical_cltv": rules.round_to_cents(revenue),
            "aov": rules.round_to_cents(aov),
            "predicted_cltv": rules.round_to_cents(predicted_value * retention_factor),
        }
    )


def with_order_labels(customers: DataFrame) -> DataFrame:
    """Add all labels derived solely from orders. Requires the cutoff columns."""
    return with_lifetime_value(with_segment_name(with_tiers(with_audience(customers))))


def with_engagement(
    customers: DataFrame, scores: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Left join the engagement score and level. A missing score defaults to 0 and a missing level to Not Active."""
    join_keys = [*by, "profile_id"]
    joined = customers.join(
        scores.select(*join_keys, "ces_score", "engagement_level"), join_keys, "left"
    )
    return joined.fillna({"ces_score": 0, "engagement_level": NOT_ACTIVE})


def with_persona(customers: DataFrame) -> DataFrame:
    labels = map(col, ("macro_segment", "audience_type", "engagement_level"))
    return customers.withColumn("persona_overlay", rules.persona(*labels))


def with_tier_bounds(customers: DataFrame) -> DataFrame:
    """Add the display range for each RFM tier. Revenue overrides do not affect these ranges."""
    low, high = (
        {
            metric: rules.round_cutoff(col(f"{metric}_{level}"))
            for metric in TIERED_METRICS
        }
        for level in ("low", "high")
    )
    bounds = (
        *rules.tier_range(
            col("f_tier"), low["frequency"], high["frequency"], last="High"
        ),
        *rules.tier_range(
            col("m_tier"), low["total_revenue"], high["total_revenue"], last="High"
        ),
        *rules.tier_range(
            col("r_tier"), low["recency_days"] + 1, high["recency_days"] + 1, last="Low"
        ),
    )
    return customers.withColumns(dict(zip(TIER_BOUND_COLUMNS, bounds, strict=True)))


def with_level_bounds(customers: DataFrame) -> DataFrame:
    min_score, max_score = rules.level_range(col("engagement_level"))
    return customers.withColumns({"ces_min": min_score, "ces_max": max_score})


def build_customer_view(
    customers: DataFrame, scores: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Build all ``VIEW_COLUMNS``. Scores are joined first to avoid shuffling the label columns."""
    labelled = with_persona(with_order_labels(with_engagement(customers, scores, by)))
    return with_level_bounds(with_tier_bounds(labelled))
