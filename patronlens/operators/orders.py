"""Parse raw orders and aggregate them into per-customer recency, frequency and revenue metrics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    lit,
    min_by,
    struct,
)

from patronlens.functions.columns import (
    ascending_nulls_last,
    alias_columns,
    sum_columns,
)
from patronlens.functions.parsing import MONEY, parse_price, parse_time
from patronlens.functions.times import (
    elapsed_days,
    timestamp_literal,
    descending_time_key,
)
from patronlens.operators.frames import coalesce_to_parallelism
from patronlens.operators.joins import join_group_summary

RAW_ORDER_COLUMNS = ("id", "profile_id", "processed_at", "current_total_price")
ORDER_COLUMNS = ("id", "profile_id", "processed_at", "price")
METRIC_COLUMNS = (
    "profile_id",
    "first_purchase_date",
    "last_purchase_date",
    "frequency",
    "total_revenue",
    "recency_days",
    "lifespan",
)


def parse_orders(raw_orders: DataFrame) -> DataFrame:
    """Parse timestamps and prices without dropping rows. Invalid timestamps become null and invalid prices 0."""
    price = coalesce(parse_price(col("price")), lit(0).cast(MONEY))
    renamed = raw_orders.withColumnRenamed("current_total_price", "price")
    return renamed.withColumns(
        {"processed_at": parse_time(col("processed_at")), "price": price}
    )


def limit_orders(orders: DataFrame, limit: int) -> DataFrame:
    """Return a deterministic subset of ``limit`` orders for a trial, regardless of input partitioning.

    Candidates are prefiltered by id, so only those rows are fully read and parsed.
    """
    lowest_ids = (
        coalesce_to_parallelism(orders.select("id").dropna()).orderBy("id").limit(limit)
    )
    id_count, max_id = lowest_ids.agg(count("id"), F.max("id")).first()
    candidates = orders.filter(col("id") <= max_id) if id_count == limit else orders
    return (
        coalesce_to_parallelism(candidates)
        .orderBy(*[asc_nulls_last(name) for name in ORDER_COLUMNS])
        .limit(limit)
    )


def aggregate_orders(
    orders: DataFrame, by: Sequence[str] = (), **extra: Column
) -> DataFrame:
    """Compute each buyer's first and last order time, order count, exact ``revenue`` and ``extra`` aggregates.

    Guest orders are kept as one row with a null ``profile_id`` because they affect the analysis time.
    """
    return orders.groupBy(*by, "profile_id").agg(
        F.min("processed_at").alias("first_purchase_date"),
        F.max("processed_at").alias("last_purchase_date"),
        count("id").alias("frequency"),
        F.sum("price").alias("revenue"),
        *alias_columns(extra),
    )


def order_totals_merge_exprs() -> dict[str, Column]:
    """Return the aggregate expressions that merge partial results from ``aggregate_orders``."""
    return {
        "first_purchase_date": F.min("first_purchase_date"),
        "last_purchase_date": F.max("last_purchase_date"),
        "frequency": F.sum("frequency"),
        "revenue": F.sum("revenue"),
    }


def merge_totals(totals: DataFrame, **extra: Column) -> DataFrame:
    return totals.groupBy("profile_id").agg(
        *alias_columns(order_totals_merge_exprs() | extra)
    )


def compute_customer_metrics(
    totals: DataFrame, by: Sequence[str] = (), analysis_time: datetime | None = None
) -> DataFrame:
    """Compute customer metrics as of ``analysis_time``, which defaults to each group's latest order time.

    ``totals`` is read twice, so pass a materialized DataFrame. Customers with no order timestamp get
    a recency of 0 and a null lifespan.
    """
    customers = totals.filter("profile_id IS NOT NULL")
    as_of = col("analysis_time")
    if analysis_time:
        with_analysis_time = customers.withColumn(
            "analysis_time", timestamp_literal(analysis_time)
        )
    else:
        analysis_times = totals.groupBy(*by).agg(
            F.max("last_purchase_date").alias("analysis_time")
        )
        with_analysis_time = join_group_summary(customers, analysis_times, by)
    return with_analysis_time.withColumns(
        {
            "total_revenue": col("revenue").cast("double"),
            "recency_days": coalesce(
                elapsed_days(col("last_purchase_date"), as_of), lit(0)
            ),
            "lifespan": elapsed_days(col("first_purchase_date"), as_of),
        }
    )


def exact_revenue() -> Column:
    """Sum revenue as decimals before casting to double, so the result is independent of row order."""
    return F.sum("revenue").cast("double")


def latest_versions(orders: DataFrame) -> DataFrame:
    """Deduplicate orders by id, keeping the most recently loaded version and summing ``versions``.

    Ties are broken deterministically on column values, so batches may be merged in any order.
    """
    version = struct("profile_id", "processed_at", "price", "loaded_at")
    sort_key = ascending_nulls_last(
        descending_time_key(col("loaded_at")),
        col("price"),
        col("profile_id"),
        col("processed_at"),
    )
    deduplicated = orders.groupBy("id").agg(
        min_by(version, sort_key).alias("latest"), *sum_columns("versions")
    )
    return deduplicated.select("id", "latest.*", "versions")
