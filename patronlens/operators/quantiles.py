"""Distributed quantiles for arbitrarily large groups.

Spark's exact ``percentile`` collects all distinct values of a group in one task. This module builds
a histogram instead, finds the buckets that contain the target ranks, and refines only those until
each holds a single distinct value. Two passes suffice for realistic data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    floor,
    get,
    lit,
    log1p,
    percentile_approx,
    posexplode,
    signum,
    when,
)

from patronlens.functions.columns import alias_columns
from patronlens.operators.joins import lookup_join
from patronlens.scratch import materialize

# First-pass buckets have a relative width of about 0.1%; 1.5 million of them cover all doubles.
BUCKETS_PER_LOG_UNIT = 1024
# Maximum sub-buckets per bucket in a refinement pass, which bounds the rows one task sorts per bucket.
MAX_SUB_BUCKETS = 1_000_000

SKETCH_ACCURACY = 10_000
SKETCH_STEPS = 2_000


def exact_quantiles(
    frame: DataFrame,
    metrics: Sequence[str],
    levels: Mapping[str, Column | float],
    by: Sequence[str] = (),
    most_pieces: int = MAX_SUB_BUCKETS,
) -> DataFrame:
    """Return exact quantiles per group, with a ``<metric>_<level name>`` column for each metric and level.

    Level q is linearly interpolated at position (n - 1) * q of the sorted non-null values. A level
    may be a column that is constant within each group. ``frame`` is scanned once per pass.
    """
    level_columns = {
        f"level_{name}": lit(level).cast("double") for name, level in levels.items()
    }
    metric_values = array(*[col(metric).cast("double") for metric in metrics])
    bucket = floor(signum("value") * log1p(F.abs("value")) * BUCKETS_PER_LOG_UNIT)
    values = (
        frame.select(
            *by,
            *alias_columns(level_columns),
            posexplode(metric_values).alias("metric", "value"),
        )
        .filter("value IS NOT NULL")
        .withColumn("bucket", bucket)
    )

    target_buckets = _find_target_buckets(values, list(level_columns), by)
    is_last_pass = False
    while not is_last_pass:
        # Ungrouped input has at most two buckets per metric and level, so collect them instead of writing a table.
        target_buckets = (
            materialize(target_buckets)
            if by
            else frame.sparkSession.createDataFrame(target_buckets.toArrow())
        )
        is_last_pass = target_buckets.filter(
            f"least < greatest AND size > {most_pieces}"
        ).isEmpty()
        target_buckets = _refine_buckets(values, target_buckets, by, most_pieces)

    # Only a few rows remain per group, so one shuffle serves both aggregations.
    adjacent_values = (
        target_buckets.repartition(*by) if by else target_buckets.repartition(1)
    )
    quantile_columns = [
        expr(
            f"max(quantile) FILTER (WHERE metric = {metric_index} AND level = {level_index}) AS {metric}_{name}"
        )
        for metric_index, metric in enumerate(metrics)
        for level_index, name in enumerate(levels)
    ]
    return _interpolate(adjacent_values, by).groupBy(*by).agg(*quantile_columns)


def approximate_quantiles(
    frame: DataFrame,
    metrics: Sequence[str],
    levels: Mapping[str, Column | float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Approximate the output of ``exact_quantiles`` in a single pass using mergeable sketches.

    Sketches only accept constant levels, so they are evaluated on an evenly spaced grid and each
    group uses the nearest point. The combined sketch and grid rank error is under 0.04% of the rows.
    """
    level_grid = expr(
        f"array({', '.join(f'{step / SKETCH_STEPS}D' for step in range(SKETCH_STEPS + 1))})"
    )
    sketches = {
        metric: percentile_approx(
            col(metric).cast("double"), level_grid, SKETCH_ACCURACY
        )
        for metric in metrics
    }
    grid_indices = {
        name: F.round(F.max(lit(level)) * SKETCH_STEPS).cast("int")
        for name, level in levels.items()
    }
    quantile_columns = {
        f"{metric}_{name}": get(metric, name) for metric in metrics for name in levels
    }
    return (
        frame.groupBy(*by)
        .agg(*alias_columns(sketches | grid_indices))
        .select(*by, *alias_columns(quantile_columns))
    )


def _find_target_buckets(
    values: DataFrame, level_columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Find the one or two buckets containing the values on either side of each level's position."""
    metric_window = Window.partitionBy(*by, "metric")
    buckets = _compute_bucket_stats(
        values, [*by, "metric", "bucket", *level_columns]
    ).withColumns(
        {
            "below": _count_values_below(metric_window),
            "last_rank": (F.sum("size").over(metric_window) - 1).cast("decimal(18,0)"),
        }
    )
    # Cast levels to decimal to avoid floating-point error: 0.7 * 10 must be exactly position 7.
    positions = array(
        *[col("last_rank") * col(name).cast("decimal(19,18)") for name in level_columns]
    )
    per_level = buckets.select("*", posexplode(positions).alias("level", "position"))
    return _filter_adjacent_buckets(per_level).drop("last_rank", *level_columns)


def _refine_buckets(
    values: DataFrame, target_buckets: DataFrame, by: Sequence[str], most_pieces: int
) -> DataFrame:
    """Refine each multi-value bucket into distinct values if it is small enough, or else equal-width sub-buckets."""
    unresolved = target_buckets.filter("least < greatest").withColumnsRenamed(
        {"least": "start", "greatest": "end", "below": "offset", "size": "rows_inside"}
    )
    value = col("value")
    start = col("start")
    end = col("end")
    candidates = lookup_join(values, unresolved, [*by, "metric", "bucket"]).filter(
        value.between(start, end)
    )
    equal_width_bucket = floor((value - start) / (end - start) * most_pieces)
    sub_bucket = when(col("rows_inside") <= most_pieces, value).otherwise(
        equal_width_bucket
    )
    parent_keys = [*by, "metric", "bucket", "level", "position", "offset"]
    sub_buckets = _compute_bucket_stats(
        candidates.withColumn("piece", sub_bucket), [*parent_keys, "piece"]
    )
    sub_buckets = sub_buckets.withColumn(
        "below", col("offset") + _count_values_below(Window.partitionBy(*parent_keys))
    )
    return target_buckets.filter("least = greatest").unionByName(
        _filter_adjacent_buckets(sub_buckets).select(*target_buckets.columns)
    )


def _compute_bucket_stats(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    return values.groupBy(*keys).agg(
        count("*").alias("size"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    )


def _count_values_below(window: WindowSpec) -> Column:
    return F.sum("size").over(window.orderBy("least")) - col("size")


def _filter_adjacent_buckets(buckets: DataFrame) -> DataFrame:
    return buckets.filter("position > below - 1 AND position < below + size")


def _interpolate(adjacent_values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Linearly interpolate ``quantile`` between the two values adjacent to each position.

    A double represents 0.25 exactly but not 0.7. Inexact fractions are scaled by 1e9 first;
    otherwise 45 * 0.7 would not equal 31.5.
    """
    bounds = adjacent_values.groupBy(*by, "metric", "level", "position").agg(
        F.min("least").alias("lower"), F.max("least").alias("upper")
    )
    return bounds.selectExpr(
        "*",
        "position % 1 AS fraction",
        "if(fraction * 1024 % 1 = 0, 1, 1000000000) AS denominator",
        "lower + (upper - lower) * double(fraction * denominator) / denominator AS quantile",
    )
