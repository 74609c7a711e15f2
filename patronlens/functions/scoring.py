"""Column expressions for computing the engagement score.

Multipliers are stored as integer tenths, so sums over events are fast and independent of
partitioning. An event's *points* are the product of its two multipliers, in hundredths.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    expr,
    floor,
    lit,
    nanvl,
    struct,
    transform,
    when,
)

from patronlens.event_kinds import EVENT_KINDS
from patronlens.functions.columns import safe_divide

WINDOW_DAYS = 90

# Multipliers in tenths, keyed by the inclusive upper bound on event age in days or event count.
RECENCY_TENTHS = {3: 15, 14: 12, 30: 10, 90: 7}
OLDEST_TENTHS = 4
FREQUENCY_TENTHS = {1: 10, 3: 12, 7: 14, 15: 16}
MOST_FREQUENT_TENTHS = 17

# Engagement levels with the range of scores shown for each.
NOT_ACTIVE = "Not Active"
LEVEL_RANGES = {
    "Very High": (81, 100),
    "High": (61, 80),
    "Medium": (41, 60),
    "Low": (21, 40),
    "Very Low": (1, 20),
    NOT_ACTIVE: (0, 0),
}
# Floating-point error in scaling can push a score on a level boundary this far below it.
DIVISION_TOLERANCE = 1e-11


def event_name(kind: Column) -> Column:
    return lit([event_kind.name for event_kind in EVENT_KINDS])[kind]


def recency_tenths(days_since: Column) -> Column:
    """Return the recency multiplier in tenths. It decays with age; future-dated events get the maximum."""
    return _map_to_band(days_since, RECENCY_TENTHS, OLDEST_TENTHS)


def frequency_tenths(event_count: Column) -> Column:
    """Return the frequency multiplier in tenths. It grows with a member's per-kind event count in the window."""
    return _map_to_band(event_count, FREQUENCY_TENTHS, MOST_FREQUENT_TENTHS)


def literal_weights(weights: Sequence[float]) -> Column:
    """Build the ``split_weights`` struct for one tenant, using integers if all weights are small whole numbers."""
    if all(weight == int(weight) and abs(weight) <= 100 for weight in weights):
        int_weights = lit([int(weight) for weight in weights])
        return struct(
            int_weights.alias("exact"), lit(None).cast("array<double>").alias("other")
        )
    return split_weights(lit([float(weight) for weight in weights]))


def split_weights(weights: Column) -> Column:
    """Split an array of weights into decimal and double arrays without losing precision.

    Weights that cast losslessly to decimal, such as 0.1, go in ``exact`` and sum exactly. The rest, such as
    1e14 or 1/3, remain doubles in ``other``. Unused positions are 0 in ``exact`` and null in ``other``.
    """

    def to_exact_decimal(weight: Column) -> Column:
        decimal = weight.try_cast("decimal(17,12)")
        return when(decimal.cast("double") == weight, decimal)

    return struct(
        transform(
            weights, lambda weight: coalesce(to_exact_decimal(weight), lit(Decimal(0)))
        ).alias("exact"),
        transform(
            weights, lambda weight: when(to_exact_decimal(weight).isNull(), weight)
        ).alias("other"),
    )


def kind_score(points: Column) -> Column:
    """Compute a row's weighted score from its points and its ``kind`` and ``weights`` columns."""
    return _combine_points(
        expr("weights.exact[kind]") * points, [expr("weights.other[kind]") * points]
    )


def summed_score(points: Column, weights_col: str = "weights") -> Column:
    """Aggregate a group's points into a weighted score. Doubles are added in kind order for determinism."""
    kind_weights = [
        expr(f"if(kind = {kind}, {weights_col}.other[{kind}], NULL)")
        for kind in range(len(EVENT_KINDS))
    ]
    return _combine_points(
        F.sum(expr(f"{weights_col}.exact[kind]") * points),
        [F.sum(weight * points) for weight in kind_weights],
    )


def scaled_score(score: Column, min_score: Column, max_score: Column) -> Column:
    """Min-max scale a score to 0-100, returning null if the minimum equals the maximum."""
    return nanvl(safe_divide(score - min_score, max_score - min_score) * 100, lit(None))


def round_score(score: Column) -> Column:
    """Round half up to an integer, first rounding to nine decimals so floating-point error cannot affect ties."""
    return F.round(F.round(score, 9)).cast("bigint")


def engagement_level(score: Column, min_score: Column, max_score: Column) -> Column:
    """Assign a level from the unrounded scaled score, so 80.6 is displayed as 81 but is still High."""
    percent = floor(scaled_score(score, min_score, max_score) + DIVISION_TOLERANCE)
    levels_by_upper_bound = {
        LEVEL_RANGES[level][1]: level for level in ("Very Low", "Low", "Medium", "High")
    }
    return _map_to_band(coalesce(percent, lit(0)), levels_by_upper_bound, "Very High")


def level_rank(level: Column) -> Column:
    """Return a level's ordinal rank, which increases with engagement."""
    return array_position(lit(list(reversed(LEVEL_RANGES))), level)


def _combine_points(exact_points: Column, other_points: Sequence[Column]) -> Column:
    exact_score = (exact_points.cast("decimal(32,12)") * lit(Decimal("0.01"))).cast(
        "double"
    )
    return (
        exact_score
        + reduce(add, [coalesce(points, lit(0.0)) for points in other_points]) / 100
    )


def _map_to_band(
    value: Column, results_by_upper_bound: dict[int, object], default: object
) -> Column:
    (first_bound, first_result), *rest = results_by_upper_bound.items()
    result = when(value <= first_bound, first_result)
    for upper_bound, band_result in rest:
        result = result.when(value <= upper_bound, band_result)
    return result.otherwise(default)
