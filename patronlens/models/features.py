"""Build point-in-time customer features and outcome labels."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, datediff, explode, expr

from patronlens.functions.columns import alias_columns
from patronlens.functions.scoring import WINDOW_DAYS
from patronlens.functions.times import date_array
from patronlens.operators.events import filter_actions_by_date, window_start

ORDER_LOOKBACK_DAYS = (30, 90, 180)
ACTION_LOOKBACK_DAYS = (14, WINDOW_DAYS)


def build_order_features(
    orders: DataFrame, dates: Sequence[date], horizon_days: int
) -> DataFrame:
    """Return one row per ``as_of`` date and customer with an order on or before that date.

    Only the labels ``later_orders`` and ``later_revenue``, which cover the next ``horizon_days``, use
    data after that date. ``orders_<n>`` and ``revenue_<n>`` cover the last n days.
    """
    dated_orders = orders.selectExpr(
        "profile_id", "price", "CAST(processed_at AS date) AS day"
    )
    exploded_df = _explode_as_of_dates(
        dated_orders.filter("profile_id IS NOT NULL"), "day", dates
    )
    period_filters = {
        f"{{}}_{days}": f"age BETWEEN 0 AND {days - 1}" for days in ORDER_LOOKBACK_DAYS
    }
    period_filters |= {
        "{}": "age >= 0",
        "later_{}": f"age BETWEEN {-horizon_days} AND -1",
    }
    aggregates = [
        "min(age) FILTER (WHERE age >= 0) AS days_silent",
        "max(age) AS days_known",
    ]
    for template, condition in period_filters.items():
        aggregates.append(f"count_if({condition}) AS {template.format('orders')}")
        aggregates.append(
            f"double(coalesce(sum(price) FILTER (WHERE {condition}), 0)) AS {template.format('revenue')}"
        )
    return (
        exploded_df.groupBy("as_of", "profile_id")
        .agg(*map(expr, aggregates))
        .filter("orders > 0")
    )


def with_action_features(
    customers: DataFrame, actions: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Add ``actions_<n>``, the count of the customer's scoring actions in the last n days.

    Profiles and contest entries are excluded: only their current state is stored, so using them
    would leak future data into the features.
    """
    scoring_actions = filter_actions_by_date(
        actions, window_start(min(dates)), max(dates)
    ).filter("kind IS NOT NULL")
    count_exprs = {
        f"actions_{days}": count_if(col("age") < days) for days in ACTION_LOOKBACK_DAYS
    }
    exploded_df = _explode_as_of_dates(scoring_actions, "event_date", dates).filter(
        col("age").between(0, WINDOW_DAYS)
    )
    action_counts = exploded_df.groupBy("as_of", "profile_id").agg(
        *alias_columns(count_exprs)
    )
    return customers.join(action_counts, ["as_of", "profile_id"], "left").fillna(
        0, list(count_exprs)
    )


def _explode_as_of_dates(
    df: DataFrame, date_column: str, dates: Sequence[date]
) -> DataFrame:
    """Repeat each row per ``as_of`` date and add its ``age`` in days, negative for rows after that date."""
    return df.withColumn("as_of", explode(date_array(dates))).withColumn(
        "age", datediff("as_of", date_column)
    )
