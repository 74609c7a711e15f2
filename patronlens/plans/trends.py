"""Segment trends over time, and backtests of historical labels against later customer behavior."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    get,
    lag,
    lit,
    try_divide,
)

from patronlens.functions.columns import sum_columns
from patronlens.functions.rules import DAYS_PER_YEAR
from patronlens.functions.times import date_array, truncate_to_month
from patronlens.operators.history import (
    build_engagement_snapshots,
    aggregate_orders_by_period,
    build_segment_snapshots,
)
from patronlens.operators.orders import exact_revenue
from patronlens.operators.segments import with_engagement
from patronlens.plans.inputs import read_community, read_orders, read_snapshots
from patronlens.scratch import materialize
from patronlens.session import run_concurrently
from patronlens.settings import (
    DEFAULT_SETTINGS,
    TenantSettings,
    month_ends,
    resolve_reporting_date,
)
from patronlens.sources import Catalog, Source


def segment_transitions(
    spark: SparkSession,
    source: Source,
    *,
    settings: TenantSettings = DEFAULT_SETTINGS,
    as_of: date | None = None,
    months: int = 12,
) -> DataFrame:
    """Aggregate customers and revenue by macro segment transition between consecutive month ends.

    Self-transitions are included, and new customers have a ``from_segment`` of ``"None"``.
    """
    as_of = resolve_reporting_date(as_of)
    dates = month_ends(as_of, months)
    prior_segment = lag("macro_segment", default="None").over(
        Window.partitionBy("profile_id").orderBy("as_of")
    )
    transitions = read_snapshots(Catalog(spark, source), dates, settings).withColumn(
        "from_segment", prior_segment
    )
    return (
        transitions.filter(col("as_of") > dates[0])
        .groupBy("as_of", "from_segment", col("macro_segment").alias("to_segment"))
        .agg(count("*").alias("customers"), exact_revenue().alias("total_revenue"))
    )


def revenue_by_prior_segment(
    spark: SparkSession,
    source: Source,
    *,
    settings: TenantSettings = DEFAULT_SETTINGS,
    as_of: date | None = None,
    months: int = 12,
) -> DataFrame:
    """Aggregate monthly orders by the buyer's segment at the previous month end.

    Using current segments would overstate VIP revenue, since those same orders made the buyers VIPs.
    Buyers without a prior snapshot are labeled ``"None"`` and anonymous buyers ``"Guest"``.
    """
    as_of = resolve_reporting_date(as_of)
    dates = month_ends(as_of, months)
    orders = read_orders(Catalog(spark, source)).withColumn(
        "order_month", truncate_to_month(col("processed_at"))
    )
    periods = materialize(aggregate_orders_by_period(orders, dates, ["order_month"]))
    segments = build_segment_snapshots(periods, dates, settings).select(
        "profile_id", "as_of", "macro_segment"
    )
    monthly_orders = periods.filter("order_month IS NOT NULL").withColumn(
        "as_of", get(date_array(dates), col("period") - 1)
    )
    prior_segment = expr(
        "if(profile_id IS NULL, 'Guest', coalesce(macro_segment, 'None'))"
    )
    return (
        monthly_orders.join(segments, ["profile_id", "as_of"], "left")
        .groupBy("order_month", prior_segment.alias("prior_segment"))
        .agg(
            *sum_columns("order_rows"),
            count("profile_id").alias("buyers"),
            exact_revenue().alias("revenue"),
        )
    )


def lifetime_value_backtest(
    spark: SparkSession,
    source: Source,
    *,
    settings: TenantSettings = DEFAULT_SETTINGS,
    as_of: date | None = None,
    months: int = 6,
) -> DataFrame:
    """Compare the lifetime value predicted ``months`` ago, prorated to the elapsed time, with
    the same customers' actual revenue since then."""
    as_of = resolve_reporting_date(as_of)
    snapshot_date = month_ends(as_of, months + 1)[0]
    customers = _snapshot_with_outcome(
        Catalog(spark, source), settings, snapshot_date, as_of
    )
    horizon_days = lit(float(settings.expected_lifespan_years * DAYS_PER_YEAR))
    forecast = try_divide(
        col("predicted_cltv") * (as_of - snapshot_date).days, horizon_days
    )
    actual = coalesce("later_revenue", lit(0))
    predictions = customers.filter("predicted_cltv IS NOT NULL")
    return predictions.groupBy("macro_segment", "audience_type").agg(
        count("*").alias("customers"),
        F.sum(forecast).alias("forecast_revenue"),
        F.sum(actual).cast("double").alias("actual_revenue"),
        avg(F.abs(forecast - actual.cast("double"))).alias("mean_absolute_error"),
    )


def engagement_purchase_lift(
    spark: SparkSession,
    source: Source,
    *,
    settings: TenantSettings = DEFAULT_SETTINGS,
    as_of: date | None = None,
    months: int = 3,
) -> DataFrame:
    """Compute the repeat purchase rate and its lift over the macro segment baseline, grouped by
    the customers' engagement level ``months`` ago."""
    as_of = resolve_reporting_date(as_of)
    catalog = Catalog(spark, source)
    snapshot_date = month_ends(as_of, months + 1)[0]
    customers, scores = run_concurrently(
        spark,
        lambda: _snapshot_with_outcome(catalog, settings, snapshot_date, as_of),
        lambda: build_engagement_snapshots(
            read_community(catalog), [snapshot_date], settings
        ),
    )
    cohorts = with_engagement(customers, scores).groupBy(
        "macro_segment", "engagement_level"
    )
    cohorts = cohorts.agg(
        count("*").alias("customers"), count("later_revenue").alias("buyers")
    )
    window = Window.partitionBy("macro_segment")
    rate = expr("buyers / customers")
    segment_rate = F.sum("buyers").over(window) / F.sum("customers").over(window)
    return cohorts.withColumns(
        {"purchase_rate": rate, "lift": try_divide(rate, segment_rate)}
    )


def _snapshot_with_outcome(
    catalog: Catalog, settings: TenantSettings, snapshot_date: date, end_date: date
) -> DataFrame:
    """Return a historical customer snapshot with ``later_revenue``, null for customers with no later orders."""
    periods = materialize(
        aggregate_orders_by_period(read_orders(catalog), [snapshot_date, end_date])
    )
    outcomes = periods.filter("period = 1").selectExpr(
        "profile_id", "revenue AS later_revenue"
    )
    return build_segment_snapshots(
        periods.filter("period = 0"), [snapshot_date], settings
    ).join(outcomes, "profile_id", "left")
