"""Rules that map customer metrics to labels. In each rule, the first matching condition applies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    least,
    lit,
    map_from_arrays,
    rint,
    when,
)

from patronlens.functions.scoring import LEVEL_RANGES

TIERS = ("High", "Medium", "Low")
MACRO_SEGMENTS = ("VIP", "Loyal", "At Risk")
ENGAGED_LEVELS = ("Very High", "High")

# Named personas by macro segment, audience type (None for any) and whether the customer is engaged.
PERSONAS = {
    ("VIP", "Returning", True): "Champions",
    ("VIP", None, False): "High Value | Silent",
    ("Loyal", "Returning", True): "Community Builders",
    ("At Risk", "Returning", True): "Emotionally Engaged | Not Buying",
    ("At Risk", "Inactive", False): "Cold",
}

# Fraction of predicted value retained after more than two, or one, purchase cycles without an order.
RETENTION_AFTER_TWO_CYCLES = 0.1
RETENTION_AFTER_ONE_CYCLE = 0.5
DAYS_PER_YEAR = 365


def audience_type(
    frequency: Column, recency_days: Column, lifespan: Column, cycle_days: Column
) -> Column:
    """Classify a customer as New (single recent order), Inactive (no order for over a cycle) or Returning."""
    return (
        when((lifespan <= cycle_days) & (frequency == 1), "New")
        .when(recency_days > cycle_days, "Inactive")
        .otherwise("Returning")
    )


def tier(value: Column, low_cutoff: Column, high_cutoff: Column) -> Column:
    """Assign a tier to a higher-is-better metric. High takes precedence if the cut-offs are equal or inverted."""
    return (
        when(value >= high_cutoff, "High")
        .when(value <= low_cutoff, "Low")
        .otherwise("Medium")
    )


def recency_tier(
    recency_days: Column, low_cutoff: Column, high_cutoff: Column
) -> Column:
    """Assign a tier to recency, where lower is better."""
    return tier(-recency_days, -high_cutoff, -low_cutoff)


def macro_segment(
    m_tier: Column, r_tier: Column, frequency: Column, vip_minimum: Column
) -> Column:
    """Classify a customer as VIP, At Risk or Loyal. Frequent high spenders are VIP regardless of recency."""
    return (
        when((m_tier == "High") & (frequency >= vip_minimum), "VIP")
        .when((m_tier == "Low") | (r_tier == "Low"), "At Risk")
        .otherwise("Loyal")
    )


def purchase_tier(frequency: Column, vip_minimum: Column) -> Column:
    """Format the order count as a label capped at the VIP minimum, such as ``3`` or ``5+``."""
    suffix = when(frequency >= vip_minimum, "+").otherwise("")
    return concat(least(frequency, vip_minimum).cast("string"), suffix)


def segment_name(macro: Column, audience: Column, purchases: Column) -> Column:
    return concat(macro, lit("_"), audience, lit("_Purchase "), purchases)


def predicted_value(
    order_value: Column, frequency: Column, lifespan: Column, years: Column
) -> Column:
    """Project a customer's spend over ``years`` at their historical order rate; null if no order is dated."""
    lifespan_days = when(lifespan < 1, 1).otherwise(lifespan)
    return order_value * (frequency / (lifespan_days / DAYS_PER_YEAR)) * years


def retention_factor(recency_days: Column, cycle_days: Column) -> Column:
    """Return the fraction of predicted value retained after adjusting for likely churn."""
    return (
        when(recency_days > cycle_days * 2.0, RETENTION_AFTER_TWO_CYCLES)
        .when(recency_days > cycle_days, RETENTION_AFTER_ONE_CYCLE)
        .otherwise(1.0)
    )


def round_to_cents(amount: Column) -> Column:
    """Round half to even at two decimal places, using the floating-point value: 0.575 becomes 0.57."""
    return rint(amount * 100) / 100


def round_cutoff(cutoff: Column) -> Column:
    """Round a cut-off half to even for display, treating null as 0."""
    return coalesce(rint(cutoff), lit(0.0)).try_cast("bigint")


def persona(macro: Column, audience: Column, level: Column) -> Column:
    """Return the matching persona, falling back to a combined label such as ``Loyal Inactive (Low)``."""
    is_engaged = level.isin(*ENGAGED_LEVELS)
    cases = []
    for (rule_macro, rule_audience, rule_engaged), name in PERSONAS.items():
        matches = (macro == rule_macro) & (is_engaged == rule_engaged)
        cases.append(
            when(
                matches & (audience == rule_audience) if rule_audience else matches,
                name,
            )
        )
    return coalesce(
        *cases, concat(macro, lit(" "), audience, lit(" ("), level, lit(")"))
    )


def tier_range(
    label: Column, medium_start: Column, last_start: Column, last: str
) -> tuple[Column, Column]:
    """Return the inclusive integer bounds displayed for a tier.

    The three tiers start at 0, ``medium_start`` and ``last_start``, and the tier given by ``last``
    has no upper bound. Ranges use rounded cut-offs while tier assignment uses unrounded ones, so
    a customer on a cut-off can fall just outside the displayed range.
    """
    lower_bound = (
        when(label == last, last_start)
        .when(label == "Medium", medium_start)
        .otherwise(0)
    )
    next_start = when(label == "Medium", last_start).when(label != last, medium_start)
    return lower_bound, next_start - 1


def level_range(level: Column) -> tuple[Column, Column]:
    """Return the minimum and maximum score displayed for an engagement level."""
    levels = lit(list(LEVEL_RANGES))
    min_scores, max_scores = (
        map_from_arrays(levels, lit(list(bounds)))
        for bounds in zip(*LEVEL_RANGES.values())
    )
    return min_scores[level].cast("bigint"), max_scores[level].cast("bigint")
