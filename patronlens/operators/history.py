"""Point-in-time snapshots of customers and scores. All dates are computed in one pass over the raw
data, and ``dates`` must be ascending. Window functions operate on one row per customer and period.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lag,
    lead,
    lit,
    struct,
    when,
)

from patronlens.functions.columns import alias_columns
from patronlens.functions.times import date_array
from patronlens.operators.engagement import (
    score_event_counts,
    event_count_aggregates,
    with_weights,
)
from patronlens.operators.events import Community, window_start
from patronlens.operators.frames import explode_variants
from patronlens.operators.orders import (
    order_totals_merge_exprs,
    compute_customer_metrics,
    aggregate_orders,
)
from patronlens.operators.segments import with_cutoffs, with_order_labels, with_settings
from patronlens.scratch import materialize
from patronlens.settings import TenantSettings

INTERVAL_LABELS = ("macro_segment", "audience_type")


def aggregate_orders_by_period(
    orders: DataFrame, dates: Sequence[date], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``aggregate_orders`` totals and ``order_rows`` per ``period``, the index of the first
    date on or after the order date.

    Orders with a null date or a date after all ``dates`` are assigned period ``len(dates)``.
    """
    cases = " ".join(
        f"WHEN order_date <= DATE '{period_end}' THEN {period}"
        for period, period_end in enumerate(dates)
    )
    dated_orders = orders.withColumn("order_date", col("processed_at").cast("date"))
    binned_orders = dated_orders.withColumn(
        "period", expr(f"CASE {cases} ELSE {len(dates)} END")
    )
    return aggregate_orders(binned_orders, [*by, "period"], order_rows=count("*"))


def build_segment_snapshots(
    period_totals: DataFrame, dates: Sequence[date], settings: TenantSettings
) -> DataFrame:
    """Compute each customer's metrics and labels per date, matching what a run on that date would produce.

    ``dates`` must be the dates passed to ``aggregate_orders_by_period``, or a prefix of them.
    """
    return with_order_labels(
        with_cutoffs(
            with_settings(compute_snapshot_metrics(period_totals, dates), settings),
            ["as_of"],
        )
    )


def compute_snapshot_metrics(
    period_totals: DataFrame, dates: Sequence[date], by: Sequence[str] = ()
) -> DataFrame:
    """Compute each customer's metrics per ``as_of`` date, relative to their group's latest order as of that date."""
    window = Window.partitionBy(*by, "profile_id").orderBy("period")
    running_totals = {
        name: aggregate.over(window)
        for name, aggregate in order_totals_merge_exprs().items()
    }
    period = col("period")
    dates_covered = coalesce(lead("period").over(window) - period, lit(len(dates)))
    # Materialize only periods with orders; the rest are forward-filled on read.
    changes = materialize(
        period_totals.withColumns({**running_totals, "dates_covered": dates_covered})
    )
    totals = changes.withColumn(
        "as_of", explode(F.slice(date_array(dates), period + 1, "dates_covered"))
    )
    return compute_customer_metrics(
        totals.select("as_of", *by, "profile_id", *running_totals), ["as_of", *by]
    )


def compute_snapshot_tallies(
    community: Community, dates: Sequence[date], *member_columns: str
) -> DataFrame:
    """Aggregate member events over the scoring window ending on each date, excluding later events."""
    aggregates, date_variants = {}, []
    for as_of in dates:
        window_occurrences = when(
            col("event_date").between(window_start(as_of), as_of), col("occurrences")
        )
        prefix = f"on_{as_of:%Y%m%d}_"
        date_aggs = event_count_aggregates(as_of, window_occurrences, prefix)
        aggregates |= date_aggs
        date_variants.append(
            {"as_of": lit(as_of)}
            | {name.removeprefix(prefix): col(name) for name in date_aggs}
        )
    # An event falls in several windows, so shuffle the dates in wide format and unpivot afterwards.
    events = community.events(since=window_start(dates[0]), through=dates[-1])
    event_counts = events.groupBy("profile_id", "kind").agg(*alias_columns(aggregates))
    member_event_counts = event_counts.join(
        community.members(*member_columns), "profile_id"
    )
    return (
        explode_variants(member_event_counts, date_variants)
        .drop(*aggregates)
        .filter("events > 0")
    )


def build_engagement_snapshots(
    community: Community, dates: Sequence[date], settings: TenantSettings
) -> DataFrame:
    return score_event_counts(
        with_weights(compute_snapshot_tallies(community, dates), settings), ["as_of"]
    )


def snapshots_to_intervals(snapshots: DataFrame) -> DataFrame:
    """Convert each row to an open validity interval covering one snapshot, as input to ``merge_spells``."""
    return snapshots.selectExpr(
        "profile_id",
        "as_of AS valid_from",
        "CAST(NULL AS date) AS valid_to",
        *INTERVAL_LABELS,
        "1L AS snapshots",
    )


def merge_spells(spells: DataFrame) -> DataFrame:
    """Merge each customer's consecutive open intervals with equal labels, and close all but the last (SCD Type 2).

    Intervals that are already closed pass through without a shuffle.
    """
    window = Window.partitionBy("profile_id").orderBy("valid_from")
    labels = struct(*INTERVAL_LABELS)
    flagged_df = spells.filter("valid_to IS NULL").withColumn(
        "starts", ~labels.eqNullSafe(lag(labels).over(window))
    )
    merged_df = (
        flagged_df.withColumn("spell", count_if("starts").over(window))
        .groupBy("profile_id", "spell", *INTERVAL_LABELS)
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.sum("snapshots").alias("snapshots"),
        )
        .withColumn("valid_to", lead("valid_from").over(window))
    )
    return spells.filter("valid_to IS NOT NULL").unionByName(merged_df.drop("spell"))
