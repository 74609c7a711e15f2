"""The customer view and its intermediate steps. All orders are treated as belonging to one tenant."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, struct, when

from patronlens.functions.rules import round_cutoff
from patronlens.operators import segments
from patronlens.operators.engagement import score_members
from patronlens.operators.orders import METRIC_COLUMNS, ORDER_COLUMNS, latest_versions
from patronlens.plans.inputs import (
    COMMUNITY_TABLES,
    build_customers,
    read_community,
    read_customers,
    read_orders,
)
from patronlens.session import run_concurrently
from patronlens.settings import DEFAULT_SETTINGS, TenantSettings, resolve_reporting_date
from patronlens.sources import Catalog, Source

TRIAL_ORDER_LIMIT = 1_000
LABEL_COLUMNS = (
    "audience_type",
    "f_tier",
    "m_tier",
    "r_tier",
    "macro_segment",
    "purchase_tier",
    "persona_overlay",
)


def build_view(
    catalog: Catalog,
    settings: TenantSettings,
    as_of: date,
    order_limit: int | None = None,
    analysis_time: datetime | None = None,
) -> DataFrame:
    """Build the customer view, including intermediate columns. All sources are opened before any is read."""
    catalog.open(["shop_orders", *COMMUNITY_TABLES])
    customers, scores = run_concurrently(
        catalog.spark,
        lambda: segments.with_cutoffs(
            read_customers(catalog, settings, order_limit, analysis_time)
        ),
        lambda: score_members(read_community(catalog), settings, as_of),
    )
    return segments.build_customer_view(customers, scores)


def customer_segments(
    spark: SparkSession,
    source: Source,
    *,
    settings: TenantSettings = DEFAULT_SETTINGS,
    as_of: date | None = None,
    analysis_time: datetime | None = None,
    order_limit: int | None = None,
) -> DataFrame:
    """Return the full customer view: metrics, tiers, segment, lifetime value, engagement and persona.

    Engagement is relative to ``as_of`` (default: today). Recency is relative to ``analysis_time``, which
    defaults to the latest order time so that a delayed export does not inflate it; set it if orders may be
    dated far in the future. Members without orders are excluded but still affect score normalization.
    """
    view = build_view(
        Catalog(spark, source),
        settings,
        resolve_reporting_date(as_of),
        order_limit,
        analysis_time,
    )
    return view.select(*segments.VIEW_COLUMNS)


def cleaned_customer_segments(
    spark: SparkSession,
    source: Source,
    *,
    settings: TenantSettings = DEFAULT_SETTINGS,
    as_of: date | None = None,
) -> DataFrame:
    """Return the customer view with resent or edited orders deduplicated, alongside raw view values.

    Keeps the latest version of each order and all rows with a null id. ``changed_labels`` lists the
    labels that differ between the views, including those that differ only because a cutoff moved.
    """
    catalog = Catalog(spark, source)
    catalog.open(["shop_orders", *COMMUNITY_TABLES])
    orders = read_orders(catalog, "loaded_at").selectExpr(
        *ORDER_COLUMNS, "loaded_at", "1L AS versions"
    )
    deduplicated = latest_versions(orders.filter("id IS NOT NULL")).unionByName(
        orders.filter("id IS NULL")
    )
    cleaned_customers, raw_customers, scores = run_concurrently(
        spark,
        lambda: segments.with_cutoffs(build_customers(deduplicated, settings)),
        lambda: segments.with_cutoffs(build_customers(orders, settings)),
        lambda: score_members(
            read_community(catalog), settings, resolve_reporting_date(as_of)
        ),
    )
    comparison_columns = (
        "frequency",
        "total_revenue",
        "name_of_segment",
        "persona_overlay",
    )
    raw_struct = struct(*dict.fromkeys([*comparison_columns, *LABEL_COLUMNS])).alias(
        "raw"
    )
    raw_view = segments.build_customer_view(raw_customers, scores).select(
        "profile_id", raw_struct
    )
    changed_labels = [
        when(col(label) != col(f"raw.{label}"), label) for label in LABEL_COLUMNS
    ]
    joined = segments.build_customer_view(cleaned_customers, scores).join(
        raw_view, "profile_id"
    )
    return joined.select(
        *segments.VIEW_COLUMNS,
        *[col(f"raw.{name}").alias(f"raw_{name}") for name in comparison_columns],
        concat_ws(",", *changed_labels).alias("changed_labels"),
    )


def orders_typed(spark: SparkSession, source: Source) -> DataFrame:
    """Parse all raw order rows leniently: invalid timestamps become null and invalid prices become 0."""
    return read_orders(Catalog(spark, source))


def rfm_metrics(
    spark: SparkSession, source: Source, *, order_limit: int | None = None
) -> DataFrame:
    """Return recency, frequency and revenue per customer. Orders are not deduplicated."""
    return read_customers(Catalog(spark, source), order_limit=order_limit).select(
        *METRIC_COLUMNS
    )


def trial_order_limit(
    spark: SparkSession, source: Source, *, order_limit: int = TRIAL_ORDER_LIMIT
) -> DataFrame:
    """Compute customer metrics from only the lowest-numbered orders, to test a new tenant's export."""
    return rfm_metrics(spark, source, order_limit=order_limit)


def rfm_thresholds(
    spark: SparkSession, source: Source, *, settings: TenantSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the exact tier cutoffs, both as applied and rounded to integers for display."""
    cutoffs = _unpivot_cutoffs(
        segments.compute_tier_cutoffs(read_customers(Catalog(spark, source), settings))
    )
    return cutoffs.withColumns(
        {
            f"{bound}_int": round_cutoff(col(f"{bound}_value"))
            for bound in ("low", "high")
        }
    )


def approx_rfm_thresholds(
    spark: SparkSession, source: Source, *, settings: TenantSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate tier cutoffs with single-pass quantile sketches, with a rank error of at most 0.1%."""
    customers = read_customers(Catalog(spark, source), settings)
    cutoffs = _unpivot_cutoffs(segments.compute_tier_cutoffs(customers, exact=False))
    return cutoffs.selectExpr(
        "metric", f"{customers.count()}L AS customers", "low_value", "high_value"
    )


def rfm_tiers(
    spark: SparkSession, source: Source, *, settings: TenantSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign each customer a High, Medium or Low tier for frequency, revenue and recency."""
    customers = segments.with_cutoffs(read_customers(Catalog(spark, source), settings))
    return segments.with_tiers(customers).select(
        "profile_id", "f_tier", "m_tier", "r_tier"
    )


def audience_types(
    spark: SparkSession, source: Source, *, settings: TenantSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Classify each customer as New, Returning or Inactive based on the tenant's purchase cycle."""
    customers = segments.with_audience(read_customers(Catalog(spark, source), settings))
    return customers.select(
        "profile_id", "frequency", "recency_days", "lifespan", "audience_type"
    )


def macro_segments(
    spark: SparkSession, source: Source, *, settings: TenantSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Classify each customer as VIP, Loyal or At Risk, with purchase tier and full segment name."""
    customers = segments.with_order_labels(
        segments.with_cutoffs(read_customers(Catalog(spark, source), settings))
    )
    return customers.select(
        "profile_id", "macro_segment", "purchase_tier", "name_of_segment"
    )


def lifetime_values(
    spark: SparkSession, source: Source, *, settings: TenantSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each customer's historical and churn-adjusted predicted lifetime value."""
    customers = segments.with_lifetime_value(
        read_customers(Catalog(spark, source), settings)
    )
    return customers.select("profile_id", "historical_cltv", "aov", "predicted_cltv")


def customer_personas(
    spark: SparkSession,
    source: Source,
    *,
    settings: TenantSettings = DEFAULT_SETTINGS,
    as_of: date | None = None,
) -> DataFrame:
    """Return each customer's marketing persona and the three labels it is derived from."""
    as_of = resolve_reporting_date(as_of)
    return build_view(Catalog(spark, source), settings, as_of).select(
        "profile_id",
        "macro_segment",
        "audience_type",
        "ces_score",
        "engagement_level",
        "persona_overlay",
    )


def tier_bounds(
    spark: SparkSession,
    source: Source,
    *,
    settings: TenantSettings = DEFAULT_SETTINGS,
    as_of: date | None = None,
) -> DataFrame:
    """Return the numeric bounds of each customer's tiers and engagement level, for display and filtering."""
    as_of = resolve_reporting_date(as_of)
    return build_view(Catalog(spark, source), settings, as_of).select(
        "profile_id", *segments.BOUND_COLUMNS
    )


def _unpivot_cutoffs(cutoffs: DataFrame) -> DataFrame:
    rows = [
        f"'{metric}', {metric}_low, {metric}_high" for metric in segments.TIERED_METRICS
    ]
    return cutoffs.selectExpr(
        f"stack({len(rows)}, {', '.join(rows)}) AS (metric, low_value, high_value)"
    )
