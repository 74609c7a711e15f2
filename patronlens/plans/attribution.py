"""Attribute orders and revenue to preceding community activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    inline,
    lit,
    sequence,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
)

from patronlens.functions.columns import alias_columns
from patronlens.functions.scoring import WINDOW_DAYS, event_name, kind_score
from patronlens.operators.engagement import (
    event_count_aggregates,
    event_points,
    weighted_score,
    with_weights,
)
from patronlens.plans.inputs import read_community, read_orders
from patronlens.settings import DEFAULT_SETTINGS, TenantSettings
from patronlens.sources import Catalog, Source

_ORDER_DAY_COLUMNS = ("profile_id", "eve", "orders", "revenue")


def order_attribution(
    spark: SparkSession, source: Source, *, settings: TenantSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Attribute monthly orders and revenue to event kinds, excluding orders without a timestamp.

    Each order is split in proportion to each kind's contribution to the buyer's raw score on the previous
    day. Guest orders are attributed to ``Guest``, and orders from buyers with no score that day to ``None``.
    """
    catalog = Catalog(spark, source)
    orders = read_orders(catalog).selectExpr(
        "profile_id", "price", "CAST(processed_at AS date) - 1 AS eve"
    )
    agg_exprs = [count("*").alias("orders"), F.sum("price").alias("revenue")]
    daily_orders = (
        orders.groupBy("profile_id", "eve").agg(*agg_exprs).filter("eve IS NOT NULL")
    )
    event_counts = _compute_pre_order_tallies(
        daily_orders, read_community(catalog).daily_events()
    )

    # The collected list is bounded: each member and order day has at most one row per event kind.
    contribution = struct(
        event_name(col("kind")).alias("event_name"),
        kind_score(event_points()).alias("score"),
    )
    contributions = collect_list(when(contribution["score"] != 0, contribution)).alias(
        "parts"
    )
    scored = (
        with_weights(event_counts, settings)
        .groupBy(*_ORDER_DAY_COLUMNS)
        .agg(contributions, weighted_score().alias("total"))
    )
    fallback = expr(
        "array(struct(if(profile_id IS NULL, 'Guest', 'None') AS event_name, 1D AS score))"
    )
    exploded = scored.select(
        "*", inline(when(col("total") != 0, col("parts")).otherwise(fallback))
    )
    share = coalesce(try_divide("score", "total"), lit(1.0))
    return exploded.groupBy(
        trunc(col("eve") + 1, "month").alias("order_month"), "event_name"
    ).agg(
        F.sum("orders").alias("touched_orders"),
        F.sum(share * col("orders")).alias("attributed_orders"),
        F.sum(share * col("revenue")).alias("attributed_revenue"),
    )


def _compute_pre_order_tallies(
    daily_orders: DataFrame, daily_events: DataFrame
) -> DataFrame:
    """Count events per kind in the lookback window ending the day before each order day.

    Order days without events get one row of null counts. Both inputs have a daily grain, which bounds
    the rows per member. A window overlaps at most two buckets of its own length, so bucketing the
    range join compares each order day only with nearby events.
    """

    def date_bucket(day: Column) -> Column:
        return floor(unix_date(day) / (WINDOW_DAYS + 1))

    window_end = col("eve")
    orders = daily_orders.withColumn(
        "block",
        explode(
            sequence(date_bucket(window_end - WINDOW_DAYS), date_bucket(window_end))
        ),
    )
    events = daily_events.withColumnRenamed("profile_id", "member")
    keys_match = (col("member") == col("profile_id")) & (
        date_bucket(col("event_date")) == col("block")
    )
    joined = orders.join(
        events,
        keys_match & col("event_date").between(window_end - WINDOW_DAYS, window_end),
        "left",
    )
    return (
        joined.fillna({"kind": 0})
        .groupBy(*_ORDER_DAY_COLUMNS, "kind")
        .agg(*alias_columns(event_count_aggregates(window_end, col("occurrences"))))
    )
