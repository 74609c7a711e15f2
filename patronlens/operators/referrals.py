"""Traverse the referral graph to any depth using pointer jumping (Wyllie, 1979).

Each iteration doubles the distance a member's pointer covers, so a chain of a million edges takes
twenty joins, with only one or two rows per member at a time. Members whose ancestor chain contains
a cycle never resolve, so iteration stops as soon as a step resolves no new members.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from patronlens.functions.columns import sum_columns
from patronlens.operators.joins import lookup_join
from patronlens.scratch import materialize

NETWORK_SUMS = ("descendants", "network_customers", "revenue")


def find_roots(profiles: DataFrame) -> DataFrame:
    """Return each member's ``root_id`` and ``depth``. Both are null if the ancestor chain contains a cycle."""

    def advance_pointers(paths: DataFrame, _hops: int) -> DataFrame:
        ancestor_paths = paths.selectExpr(
            "profile_id AS ancestor", "struct(ancestor, depth, unfinished) AS onward"
        )
        advanced = lookup_join(
            paths.filter("unfinished"), ancestor_paths, ["ancestor"], "left"
        ).selectExpr(
            "profile_id",
            "coalesce(onward.ancestor, ancestor) AS ancestor",
            "depth + coalesce(onward.depth, 0) AS depth",
            "coalesce(onward.unfinished, FALSE) AS unfinished",
        )
        return paths.filter("NOT unfinished").unionByName(advanced)

    paths = _iterate_until_converged(
        _get_valid_edges(profiles).selectExpr("*", "1L AS depth", "TRUE AS unfinished"),
        advance_pointers,
    )
    members = profiles.selectExpr("id AS profile_id").join(paths, "profile_id", "left")
    return members.selectExpr(
        "profile_id",
        "if(unfinished, NULL, coalesce(ancestor, profile_id)) AS root_id",
        "CAST(if(unfinished, NULL, coalesce(depth, 0)) AS int) AS depth",
    )


def compute_network_totals(profiles: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute ``direct_referrals``, ``max_depth`` and ``NETWORK_SUMS`` over all descendants of each
    referrer with an acyclic ancestor chain. ``customers`` has one row per buyer with their ``revenue``.

    In each iteration, a referrer whose totals cover n levels propagates them to the ancestor n hops
    up, whose totals then cover 2n levels. This avoids building the transitive closure.
    """

    def propagate_totals(referrers: DataFrame, hops: int) -> DataFrame:
        unfinished = referrers.filter("unfinished")
        propagated = unfinished.selectExpr(
            "ancestor AS profile_id", f"max_depth + {hops} AS max_depth", *NETWORK_SUMS
        )
        next_ancestors = unfinished.selectExpr(
            "profile_id AS ancestor", "ancestor AS onward"
        )
        pointers = lookup_join(
            unfinished.select("profile_id", "ancestor"), next_ancestors, ["ancestor"]
        )
        merged = referrers.drop("ancestor")
        for updates in (
            propagated,
            pointers.selectExpr("profile_id", "onward AS ancestor"),
        ):
            merged = merged.unionByName(updates, allowMissingColumns=True)
        return merged.groupBy("profile_id").agg(
            *[
                F.max(name).alias(name)
                for name in ("ancestor", "direct_referrals", "max_depth")
            ],
            *sum_columns(*NETWORK_SUMS),
            F.max("ancestor").isNotNull().alias("unfinished"),
        )

    edges = materialize(_get_valid_edges(profiles))
    referred = edges.join(
        customers.select("profile_id", "revenue"), "profile_id", "left"
    )
    direct_totals = referred.groupBy(col("ancestor").alias("profile_id")).agg(
        count("*").alias("direct_referrals"),
        count("*").alias("descendants"),
        count("revenue").alias("network_customers"),
        F.sum("revenue").alias("revenue"),
    )
    with_ancestors = direct_totals.join(edges, "profile_id", "left")
    initial_state = with_ancestors.selectExpr(
        "*", "1L AS max_depth", "ancestor IS NOT NULL AS unfinished"
    )
    return (
        _iterate_until_converged(initial_state, propagate_totals)
        .filter("NOT unfinished")
        .drop("ancestor", "unfinished")
    )


def _get_valid_edges(profiles: DataFrame) -> DataFrame:
    edges = profiles.selectExpr(
        "id AS profile_id", "referred_profile_id AS ancestor"
    ).filter("ancestor IS NOT NULL")
    return lookup_join(
        edges, profiles.selectExpr("id AS ancestor"), ["ancestor"], "left_semi"
    )


def _iterate_until_converged(
    state: DataFrame, step: Callable[[DataFrame, int], DataFrame]
) -> DataFrame:
    """Repeat ``step``, doubling the hop count, until the ``unfinished`` row count is zero or stops changing."""
    hops, previous_count = 1, None
    while True:
        state = materialize(state)
        unfinished_count = state.filter("unfinished").count()
        if unfinished_count in (0, previous_count):
            return state
        state = step(state, hops)
        hops = hops * 2
        previous_count = unfinished_count
