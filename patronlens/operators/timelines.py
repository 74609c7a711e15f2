"""Per-account time series operations with data skew handling.

Regular accounts need one shuffle and a window function. For hot keys, such as a brand or
point-of-sale account, that would sort all their rows in one task, so they are aggregated
hierarchically instead: by second, then by day, then by account.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
)

from patronlens.functions.columns import sum_columns
from patronlens.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    from_micros,
    time_bucket,
    to_micros,
)
from patronlens.operators.frames import union_all
from patronlens.operators.joins import join_group_summary, is_hot_key, find_hot_keys
from patronlens.operators.quantiles import exact_quantiles
from patronlens.scratch import materialize

Transform = Callable[[DataFrame], DataFrame]


def compute_median_gaps(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Return the number of ``gaps`` between consecutive distinct timestamps and the exact ``gap_median``
    in microseconds, for each key with at least two distinct timestamps."""
    strategies = [
        partial(strategy, keys=keys)
        for strategy in (_median_gaps_by_window, _median_gaps_by_bucket)
    ]
    return _apply_with_skew_handling(df, keys, time_col, *strategies)


def find_peak_window(
    df: DataFrame, key: str, time_col: str, length: timedelta
) -> DataFrame:
    """Return each key's ``row_count``, its ``peak`` row count in any sliding window of ``length``,
    and ``peak_at``, the end of the earliest such window. The window start is exclusive.
    """
    length_micros = length // timedelta.resolution
    strategies = [
        partial(strategy, key=key, length=length_micros)
        for strategy in (_peaks_by_window, _peaks_by_bucket)
    ]
    peaks = _apply_with_skew_handling(
        df.filter(col(time_col).isNotNull()), [key], time_col, *strategies
    )
    return peaks.select(
        key, "row_count", "peak", from_micros(col("instant")).alias("peak_at")
    )


def orders_to_spans(orders: DataFrame, lapse_days: int) -> DataFrame:
    """Convert each timestamped order to a zero-length span in a time bucket (``slot``) of ``lapse_days``.

    A lapse cannot fit within a bucket, so one merged span per bucket is enough to detect all lapses,
    regardless of order volume.
    """
    order_time = col("processed_at")
    slot = time_bucket(order_time, f"{lapse_days} DAYS").alias("slot")
    return orders.filter(order_time.isNotNull()).select(
        "profile_id", slot, order_time.alias("first_at"), order_time.alias("last_at")
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge spans per buyer and slot, and add ``returned_at``, the start of the buyer's next span, if any."""
    grouped = spans.groupBy("profile_id", "slot")
    merged = grouped.agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )
    return merged.withColumn(
        "returned_at",
        lead("first_at").over(Window.partitionBy("profile_id").orderBy("slot")),
    )


def find_lapses(spans: DataFrame, lapse_days: int) -> DataFrame:
    """Find orders in merged spans followed by ``lapse_days`` of customer inactivity, as of the latest order overall."""
    customers = join_group_summary(
        spans.filter("profile_id IS NOT NULL"),
        spans.agg(F.max("last_at").alias("clock")),
    )
    candidates = customers.withColumn(
        "inactive_from", expr(f"last_at + INTERVAL {lapse_days} DAYS")
    )
    lapsed = candidates.filter("coalesce(returned_at, clock) >= inactive_from")
    return lapsed.selectExpr(
        "profile_id", "last_at AS last_order_at", "inactive_from", "returned_at"
    )


def _apply_with_skew_handling(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    window_fn: Transform,
    bucket_fn: Transform,
) -> DataFrame:
    """Apply ``window_fn`` to regular keys and ``bucket_fn`` to any hot keys. Both receive the
    timestamp as an ``instant`` column in microseconds."""
    instants = df.select(*keys, to_micros(col(time_col)).alias("instant"))
    hot_keys = find_hot_keys(df, keys)
    if not hot_keys:
        return window_fn(instants)
    is_hot = is_hot_key(keys, hot_keys)
    return window_fn(instants.filter(~is_hot)).unionByName(
        bucket_fn(instants.filter(is_hot))
    )


def _time_bucket_levels() -> list[Column]:
    return [
        expr(f"instant DIV {MICROS_PER_SECOND}"),
        expr(f"instant DIV {MICROS_PER_DAY}"),
        lit(0),
    ]


def _median_gaps_by_window(instants: DataFrame, keys: Sequence[str]) -> DataFrame:
    key_window = Window.partitionBy(*keys)
    gaps = instants.withColumn(
        "gap", col("instant") - lag("instant").over(key_window.orderBy("instant"))
    )
    ranked = gaps.filter("gap > 0").withColumns(
        {
            "rank": row_number().over(key_window.orderBy("gap")),
            "gaps": count("*").over(key_window),
        }
    )
    median_rows = ranked.filter("rank BETWEEN gaps / 2 AND gaps / 2 + 1")
    return median_rows.groupBy(*keys, "gaps").agg(avg("gap").alias("gap_median"))


def _median_gaps_by_bucket(instants: DataFrame, keys: Sequence[str]) -> DataFrame:
    spans = (
        instants.groupBy(*keys, "instant")
        .agg(F.max("instant").alias("end"))
        .filter("end IS NOT NULL")
    )
    level_results = []
    for bucket in _time_bucket_levels():
        # The first row in a bucket has a null gap and carries the bucket's span to the next level.
        bucket_window = Window.partitionBy(*keys, "block")
        gap = col("instant") - lag("end").over(bucket_window.orderBy("instant"))
        with_gaps = spans.withColumn("block", bucket).withColumns(
            {"gap": gap, "end": F.max("end").over(bucket_window)}
        )
        level_results.append(materialize(with_gaps.drop("block")))
        spans = level_results[-1].filter("gap IS NULL")
    gaps = union_all(level_results).filter("gap IS NOT NULL")
    counts = gaps.groupBy(*keys).agg(count("*").alias("gaps"))
    return counts.join(
        exact_quantiles(gaps, ["gap"], {"median": 0.5}, keys), list(keys)
    )


def _peaks_by_window(instants: DataFrame, key: str, length: int) -> DataFrame:
    # Subtract two cumulative counts: Spark updates those incrementally but recomputes a sliding frame per row.
    window = Window.partitionBy(key).orderBy("instant")
    running_count, expired_count = (
        count("*").over(window.rangeBetween(Window.unboundedPreceding, end))
        for end in (0, -length)
    )
    window_counts = instants.withColumn("peak", running_count - expired_count)
    return window_counts.groupBy(key).agg(
        count("*").alias("row_count"), *_earliest_peak()
    )


def _peaks_by_bucket(instants: DataFrame, key: str, length: int) -> DataFrame:
    """Find peaks with a sweep line: each row increments a running count at its timestamp and decrements
    it ``length`` later. Each time bucket is reduced to its net delta and maximum prefix sum.
    """
    counts = instants.groupBy(key, "instant").agg(count("*").alias("n"))
    deltas_expr = f"stack(2, instant, n, n, n, instant + {length}, -n, -n, 0L)"
    deltas = counts.selectExpr(
        key, f"{deltas_expr} AS (instant, change, peak, row_count)"
    )
    for bucket in _time_bucket_levels():
        # For equal timestamps, apply decrements before increments.
        window = Window.partitionBy(key, "block").orderBy("instant", "change")
        preceding_sum = F.sum("change").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("change")
        candidate_peaks = deltas.withColumn("block", bucket).withColumn(
            "peak", preceding_sum + col("peak")
        )
        deltas = candidate_peaks.groupBy(key, "block").agg(
            *sum_columns("change", "row_count"), *_earliest_peak()
        )
    return deltas.drop("block", "change")


def _earliest_peak() -> list[Column]:
    return [
        F.max("peak").alias("peak"),
        max_by("instant", struct("peak", -col("instant"))).alias("instant"),
    ]
