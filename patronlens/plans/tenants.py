"""Multi-tenant jobs that process all tenants in one run, each with its own settings and statistics.

``tenant_id`` is an additional grouping key, so there is no loop over tenants and even the largest is
distributed across the cluster. Tenants with missing or invalid settings produce no output rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    desc,
    grouping_id,
    lit,
    posexplode,
)

from patronlens.event_kinds import EVENT_KINDS
from patronlens.functions.scoring import event_name
from patronlens.operators.engagement import (
    SCORE_COLUMNS,
    count_member_events,
    score_event_counts,
)
from patronlens.operators.history import (
    aggregate_orders_by_period,
    compute_snapshot_metrics,
    compute_snapshot_tallies,
)
from patronlens.operators.joins import lookup_join
from patronlens.operators.ordering import top_n_per_group
from patronlens.operators.orders import (
    compute_customer_metrics,
    exact_revenue,
    aggregate_orders,
)
from patronlens.operators.segments import (
    build_customer_view,
    with_cutoffs,
    with_order_labels,
    with_tiers,
)
from patronlens.operators.tenants import (
    resolved_weights,
    select_valid_settings,
    select_valid_weights,
    validate_settings,
)
from patronlens.plans.inputs import (
    COMMUNITY_TABLES,
    read_community,
    read_members,
    read_orders,
)
from patronlens.scratch import materialize
from patronlens.session import run_concurrently
from patronlens.settings import resolve_reporting_date
from patronlens.sources import Catalog, Source

BY_TENANT = ["tenant_id"]


class TenantRun:
    """Pipeline steps for all tenants or a given subset. Settings are validated on construction."""

    def __init__(self, catalog: Catalog, tenants: Sequence[str] | None = None):
        self.catalog = catalog
        self.is_included = (
            lit(True) if tenants is None else col("tenant_id").isin(list(tenants))
        )
        self.validated = materialize(
            validate_settings(catalog.read("tenant_configs").filter(self.is_included))
        )

    def metrics(self) -> DataFrame:
        """Return customer metrics as of each tenant's latest order, joined with the tenant's settings."""
        orders = read_orders(self.catalog, "tenant_id").filter(self.is_included)
        metrics = compute_customer_metrics(
            materialize(aggregate_orders(orders, BY_TENANT)), BY_TENANT
        )
        return lookup_join(metrics, select_valid_settings(self.validated), BY_TENANT)

    def customers(self, exact: bool = True) -> DataFrame:
        """Return customer metrics with per-tenant tier cutoffs."""
        return with_cutoffs(self.metrics(), BY_TENANT, exact)

    def snapshots(self, dates: Sequence[date]) -> DataFrame:
        """Return point-in-time customer metrics and order labels for each date, computed per tenant."""
        orders = read_orders(self.catalog, "tenant_id").filter(self.is_included)
        metrics = compute_snapshot_metrics(
            aggregate_orders_by_period(orders, dates, BY_TENANT), dates, BY_TENANT
        )
        customers = lookup_join(
            metrics, select_valid_settings(self.validated), BY_TENANT
        )
        return with_order_labels(with_cutoffs(customers, ["as_of", *BY_TENANT]))

    def scores(self, as_of: date) -> DataFrame:
        """Return member engagement scores, weighted and normalized within the tenant of each profile."""
        event_counts = count_member_events(
            read_community(self.catalog, "tenant_id"), as_of, "tenant_id"
        )
        return score_event_counts(
            lookup_join(event_counts, select_valid_weights(self.validated), BY_TENANT),
            BY_TENANT,
        )

    def score_snapshots(self, dates: Sequence[date]) -> DataFrame:
        """Return point-in-time ``scores`` for each date, using only events up to that date."""
        event_counts = compute_snapshot_tallies(
            read_community(self.catalog, "tenant_id"), dates, "tenant_id"
        )
        return score_event_counts(
            lookup_join(event_counts, select_valid_weights(self.validated), BY_TENANT),
            ["as_of", *BY_TENANT],
        )

    def view(self, as_of: date) -> DataFrame:
        self.catalog.open(["shop_orders", *COMMUNITY_TABLES])
        customers, scores = run_concurrently(
            self.catalog.spark, self.customers, lambda: self.scores(as_of)
        )
        return build_customer_view(customers, scores, BY_TENANT)

    def skipped(self) -> DataFrame:
        """Return the skipped tenants: those with invalid settings, or with orders but no settings."""
        order_tenants = (
            self.catalog.read("shop_orders", "tenant_id")
            .filter(self.is_included)
            .distinct()
        )
        missing = order_tenants.join(
            self.validated.selectExpr("tenant_id", "TRUE AS known"), "tenant_id", "left"
        )
        missing = missing.filter("known IS NULL").selectExpr(
            "tenant_id", "'no settings' AS reason"
        )
        invalid = self.validated.filter("error IS NOT NULL").selectExpr(
            "tenant_id", "'invalid ' || error AS reason"
        )
        return missing.unionByName(invalid)


def tenant_config_validation(spark: SparkSession, source: Source) -> DataFrame:
    """Return each tenant's settings with defaults applied, or the name of its first invalid setting."""
    return validate_settings(Catalog(spark, source).read("tenant_configs")).drop(
        "given_weights"
    )


def tenant_event_weights(spark: SparkSession, source: Source) -> DataFrame:
    """Return the weight of each event kind for each valid tenant, and whether it is the default."""
    tenants = validate_settings(Catalog(spark, source).read("tenant_configs"))
    kind_index = col("kind")
    return tenants.select(
        "*", posexplode(resolved_weights()).alias("kind", "weight")
    ).select(
        "tenant_id",
        lit([kind.weight_key for kind in EVENT_KINDS])[kind_index].alias("weight_key"),
        event_name(kind_index).alias("event_name"),
        "weight",
        col("given_weights")[kind_index].isNull().alias("is_default"),
    )


def tenant_engagement_scores(
    spark: SparkSession, source: Source, *, as_of: date | None = None
) -> DataFrame:
    """Compute engagement scores for all members, weighted and normalized per tenant."""
    as_of = resolve_reporting_date(as_of)
    return (
        TenantRun(Catalog(spark, source))
        .scores(as_of)
        .select("tenant_id", *SCORE_COLUMNS)
    )


def approx_tenant_tiers(spark: SparkSession, source: Source) -> DataFrame:
    """Assign tiers and segments per tenant using approximate quantiles. Only customers near a cutoff
    can differ from the exact result."""
    tiered = with_tiers(TenantRun(Catalog(spark, source)).customers(exact=False))
    metric_columns = ("frequency", "total_revenue", "recency_days")
    return tiered.select(
        "tenant_id",
        "profile_id",
        *metric_columns,
        "f_tier",
        "m_tier",
        "r_tier",
        "macro_segment",
    )


def persona_rollup(
    spark: SparkSession, source: Source, *, as_of: date | None = None
) -> DataFrame:
    """Roll up dashboard totals by tenant, macro segment and persona, labeling subtotals ``ALL``."""
    as_of = resolve_reporting_date(as_of)
    dimensions = ("tenant_id", "macro_segment", "persona_overlay")
    view = TenantRun(Catalog(spark, source)).view(as_of)
    personas = view.groupBy(*dimensions).agg(
        count("*").alias("size"),
        F.sum("revenue").alias("revenue"),
        F.sum("ces_score").alias("scores"),
    )
    totals = personas.rollup(*dimensions).agg(
        (len(dimensions) - bit_count(grouping_id())).alias("depth"),
        F.sum("size").alias("customers"),
        exact_revenue().alias("total_revenue"),
        (F.sum("scores") / F.sum("size")).alias("mean_ces_score"),
    )
    labels = [
        f"if(depth > {index}, {dimension}, 'ALL') AS {dimension}"
        for index, dimension in enumerate(dimensions)
    ]
    return totals.selectExpr(
        "depth", *labels, "customers", "total_revenue", "mean_ces_score"
    )


def winback_targets(
    spark: SparkSession, source: Source, *, per_tenant: int = 100
) -> DataFrame:
    """Return each tenant's top Inactive customers with an email address, ranked by predicted lifetime value."""
    catalog = Catalog(spark, source)
    with_email = read_members(catalog, "email").filter(col("email").contains("@"))
    customers = with_order_labels(TenantRun(catalog).customers())
    inactive = customers.filter("audience_type = 'Inactive' AND predicted_cltv > 0")
    sort_order = [desc("predicted_cltv"), "profile_id"]
    return top_n_per_group(
        inactive.join(with_email, "profile_id"),
        "tenant_id",
        sort_order,
        per_tenant,
        "target_rank",
    ).select(
        "tenant_id",
        "target_rank",
        "profile_id",
        "email",
        "macro_segment",
        "recency_days",
        "predicted_cltv",
    )
