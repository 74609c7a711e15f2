"""Referral chains and the value of each member's referral network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronlens.operators.orders import aggregate_orders
from patronlens.operators.referrals import compute_network_totals, find_roots
from patronlens.plans.inputs import read_orders
from patronlens.sources import Catalog, Source


def referral_roots(spark: SparkSession, source: Source) -> DataFrame:
    """Return the root of each member's referral chain and the member's depth in it.

    A member whose referrer is missing or deleted is their own root. A chain that leads into a cycle
    has no root.
    """
    return find_roots(
        Catalog(spark, source).read("member_profiles", "id", "referred_profile_id")
    )


def referral_network_value(spark: SparkSession, source: Source) -> DataFrame:
    """Return member, customer and revenue totals for each referrer's direct and indirect referrals."""
    catalog = Catalog(spark, source)
    profiles = catalog.read("member_profiles", "id", "referred_profile_id")
    return compute_network_totals(
        profiles, aggregate_orders(read_orders(catalog))
    ).selectExpr(
        "profile_id",
        "direct_referrals",
        "descendants",
        "CAST(max_depth AS int) AS max_depth",
        "network_customers",
        "CAST(coalesce(revenue, 0) AS double) AS network_revenue",
    )
