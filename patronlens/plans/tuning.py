"""What-if analyses and estimates for tuning tenant settings. All variants share one scan of the input."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    datediff,
    desc,
    explode,
    get,
    lit,
    product,
    sort_array,
)

from patronlens.functions.columns import sum_columns
from patronlens.functions.rules import MACRO_SEGMENTS
from patronlens.functions.scoring import engagement_level, literal_weights
from patronlens.functions.times import MICROS_PER_DAY
from patronlens.operators.engagement import (
    count_member_events,
    normalize_scores,
    score_members,
    weighted_score,
)
from patronlens.operators.frames import fill_missing_combinations, explode_variants
from patronlens.operators.joins import join_group_summary
from patronlens.operators.orders import exact_revenue
from patronlens.operators.quantiles import exact_quantiles
from patronlens.operators.segments import (
    TIERED_METRICS,
    with_cutoffs,
    with_tier_bounds,
    with_tiers,
)
from patronlens.operators.tenants import validate_settings
from patronlens.operators.timelines import compute_median_gaps
from patronlens.plans.inputs import read_community, read_customers, read_orders
from patronlens.scratch import materialize
from patronlens.settings import DEFAULT_SETTINGS, TenantSettings, resolve_reporting_date
from patronlens.sources import Catalog, Source

# (low, high) revenue cutoffs per scenario; None falls back to the percentile cutoff.
OVERRIDE_SCENARIOS = {"high": (None, 500), "low": (25, None), "both": (25, 500)}

WEIGHT_SCENARIOS = {
    "no_email": {"email_click": 0},
    "social": {"like": 3, "comment": 10, "share": 12},
    "commerce": {
        "redeem_discount": 20,
        "purchase_recommendation": 20,
        "redeem_loyalty": 20,
    },
}


def rfm_tiers_override(
    spark: SparkSession,
    source: Source,
    *,
    settings: TenantSettings = DEFAULT_SETTINGS,
    scenarios: Mapping[str, tuple[float | None, float | None]] = OVERRIDE_SCENARIOS,
) -> DataFrame:
    """Return each customer's revenue tier and segment under each revenue cutoff override scenario."""
    variants = [
        {
            "scenario": lit(name),
            "revenue_low_override": lit(low).cast("double"),
            "revenue_high_override": lit(high).cast("double"),
        }
        for name, (low, high) in scenarios.items()
    ]
    customers = with_cutoffs(read_customers(Catalog(spark, source), settings))
    tiered = with_tier_bounds(with_tiers(explode_variants(customers, variants)))
    return tiered.select(
        "scenario",
        "profile_id",
        "m_tier",
        "macro_segment",
        "monetary_min",
        "monetary_max",
    )


def percentile_sweep(
    spark: SparkSession,
    source: Source,
    *,
    settings: TenantSettings = DEFAULT_SETTINGS,
    bottom_percents: Sequence[int] = (10, 20, 25, 40),
    vip_minimums: Sequence[int] = (3, 5, 10),
) -> DataFrame:
    """Compute macro segment size and revenue for each combination of symmetric percentiles and VIP minimum."""
    customers = read_customers(Catalog(spark, source), settings)
    quantiles = {f"low_{percent}": percent / 100 for percent in bottom_percents}
    quantiles |= {
        f"high_{percent}": (100 - percent) / 100 for percent in bottom_percents
    }
    customers = join_group_summary(
        customers, exact_quantiles(customers, TIERED_METRICS, quantiles)
    )
    cutoff_columns = [
        f"{metric}_{bound}" for metric in TIERED_METRICS for bound in ("low", "high")
    ]
    variants = [
        {
            "bottom_percent": lit(percent),
            **{name: col(f"{name}_{percent}") for name in cutoff_columns},
        }
        for percent in bottom_percents
    ]
    exploded = explode_variants(customers, variants).withColumn(
        "vip_purchase_min", explode(lit(list(vip_minimums)))
    )
    dimensions = {
        "bottom_percent": bottom_percents,
        "vip_purchase_min": vip_minimums,
        "macro_segment": MACRO_SEGMENTS,
    }
    grouped = with_tiers(exploded).groupBy(*dimensions)
    totals = grouped.agg(
        count("*").alias("customers"), exact_revenue().alias("total_revenue")
    )
    return fill_missing_combinations(
        totals, ["customers", "total_revenue"], **dimensions
    )


def weight_what_if(
    spark: SparkSession,
    source: Source,
    *,
    settings: TenantSettings = DEFAULT_SETTINGS,
    as_of: date | None = None,
    scenarios: Mapping[str, Mapping[str, float]] = WEIGHT_SCENARIOS,
) -> DataFrame:
    """Count member transitions between engagement levels under each weight override scenario."""
    as_of = resolve_reporting_date(as_of)
    prefixes = {name: f"scenario_{index}_" for index, name in enumerate(scenarios)}
    overrides_by_prefix = {"": {}} | {
        prefixes[name]: overrides for name, overrides in scenarios.items()
    }
    event_counts = count_member_events(read_community(Catalog(spark, source)), as_of)
    for prefix, overrides in overrides_by_prefix.items():
        weights = replace(
            settings, engagement_weights={**settings.engagement_weights, **overrides}
        ).weights
        event_counts = event_counts.withColumn(
            f"{prefix}weights", literal_weights(weights)
        )
    score_aggs = [
        weighted_score(weights=f"{prefix}weights").alias(f"{prefix}score")
        for prefix in overrides_by_prefix
    ]
    scores = normalize_scores(
        event_counts.groupBy("profile_id").agg(*score_aggs),
        prefixes=list(overrides_by_prefix),
    )
    variants = [
        {"scenario": lit(name), "to_level": col(f"{prefix}engagement_level")}
        for name, prefix in prefixes.items()
    ]
    transitions = explode_variants(scores, variants).withColumnRenamed(
        "engagement_level", "from_level"
    )
    return transitions.groupBy("scenario", "from_level", "to_level").agg(
        count("*").alias("members")
    )


def scale_what_if(
    spark: SparkSession,
    source: Source,
    *,
    settings: TenantSettings = DEFAULT_SETTINGS,
    as_of: date | None = None,
    top_percentile: float = 0.99,
) -> DataFrame:
    """Count engagement level transitions if the normalization range were capped at a raw score percentile.

    The range normally ends at the maximum score, so this shows how much a few outliers lower
    the other members' normalized scores.
    """
    as_of = resolve_reporting_date(as_of)
    scores = score_members(read_community(Catalog(spark, source)), settings, as_of)
    scores_with_cap = join_group_summary(
        scores, exact_quantiles(scores, ["score"], {"top": top_percentile})
    )
    to_level = engagement_level(col("score"), col("lowest"), col("score_top"))
    transitions = scores_with_cap.groupBy(
        col("engagement_level").alias("from_level"), to_level.alias("to_level")
    )
    return transitions.agg(count("*").alias("members"))


def purchase_cycle_estimate(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each tenant's observed days between orders with its configured purchase cycle.

    Uses the median of per-customer median gaps, so a high-volume point-of-sale account counts only once.
    """
    catalog = Catalog(spark, source)
    tenant_settings = validate_settings(catalog.read("tenant_configs"))
    orders = read_orders(catalog, "tenant_id").filter("profile_id IS NOT NULL")
    gaps = compute_median_gaps(orders, ["tenant_id", "profile_id"], "processed_at")
    customers = materialize(gaps.selectExpr("tenant_id", "gaps", "gap_median AS habit"))
    counts = customers.groupBy("tenant_id").agg(
        *sum_columns("gaps"), count("*").alias("repeat_customers")
    )
    medians = exact_quantiles(customers, ["habit"], {"median": 0.5}, ["tenant_id"])
    return (
        counts.join(medians, "tenant_id")
        .join(tenant_settings, "tenant_id", "left")
        .select(
            "tenant_id",
            "gaps",
            "repeat_customers",
            (col("habit_median") / MICROS_PER_DAY).alias("median_gap_days"),
            col("expected_cycle_days").alias("configured_cycle_days"),
        )
    )


def second_order_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate, per tenant, the share of customers who reorder within ``days`` of their first order.

    Uses the Kaplan-Meier estimator: customers without a second order are right-censored at the tenant's latest
    order, so recent ones are ``at_risk`` only while observed and do not bias the share downward. Same-day
    orders do not count as second orders. Returns one row per ``days`` value with at least one second order.
    """
    orders = read_orders(Catalog(spark, source), "tenant_id")
    # The number of calendar days bounds both this set and the size of each tenant's window partition below.
    first_two_dates = F.slice(
        sort_array(collect_set(col("processed_at").cast("date"))), 1, 2
    )
    buyers = orders.groupBy("tenant_id", "profile_id")
    buyers = materialize(
        buyers.agg(
            first_two_dates.alias("first_days"),
            F.max("processed_at").cast("date").alias("last"),
        )
    )
    censor_dates = buyers.groupBy("tenant_id").agg(F.max("last").alias("clock"))
    customers = join_group_summary(
        buyers.filter("profile_id IS NOT NULL AND last IS NOT NULL"),
        censor_dates,
        ["tenant_id"],
    )
    first_date = get("first_days", 0)
    second_date = get("first_days", 1)
    by_duration = customers.groupBy(
        "tenant_id", datediff(coalesce(second_date, "clock"), first_date).alias("days")
    )
    counts = by_duration.agg(
        count("*").alias("customers"), count(second_date).alias("returned")
    )

    tenant_window = Window.partitionBy("tenant_id")
    risk_table = counts.withColumn(
        "at_risk", F.sum("customers").over(tenant_window.orderBy(desc("days")))
    )
    survival_prob = product(1 - col("returned") / col("at_risk")).over(
        tenant_window.orderBy("days")
    )
    curve = risk_table.select(
        "tenant_id",
        "days",
        "at_risk",
        "returned",
        (1 - survival_prob).alias("repeat_share"),
    )
    return curve.filter("returned > 0")
