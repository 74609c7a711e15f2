"""Streaming jobs for orders. The reference time is the latest order timestamp seen, including guest orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronlens.jobs.incremental import merge_order_totals
from patronlens.operators.orders import (
    METRIC_COLUMNS,
    RAW_ORDER_COLUMNS,
    compute_customer_metrics,
    parse_orders,
)
from patronlens.operators.segments import with_audience, with_settings
from patronlens.operators.timelines import find_lapses, merge_spans, orders_to_spans
from patronlens.scratch import resolve_output_dir
from patronlens.settings import DEFAULT_SETTINGS, TenantSettings
from patronlens.sinks import StoredTable, merge_by_key
from patronlens.sources import Catalog, Source
from patronlens.streaming.runner import run_stream


def stream_rfm_upsert(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    settings: TenantSettings = DEFAULT_SETTINGS,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update each customer's RFM metrics and audience from the order stream.

    Each batch upserts totals for the customers it contains. A new order advances the reference time for
    all customers, so recency and audience are derived by ``read_streamed_customers`` rather than stored.
    """
    output = resolve_output_dir(spark, output)
    totals_table = StoredTable(spark, f"{output}/customer_stream/totals")

    def upsert_customers(orders: DataFrame, batch_id: int) -> None:
        merge_order_totals(totals_table, orders, batch=batch_id)

    run_stream(
        _stream_orders(spark, source),
        f"{output}/customer_stream",
        upsert_customers,
        interval,
    )
    return read_streamed_customers(spark, output, settings)


def read_streamed_customers(
    spark: SparkSession, output: str, settings: TenantSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each customer's metrics and audience as of the latest ``stream_rfm_upsert`` batch."""
    metrics = compute_customer_metrics(
        StoredTable(spark, f"{output}/customer_stream/totals").read()
    )
    return with_audience(with_settings(metrics, settings)).select(
        *METRIC_COLUMNS, "audience_type"
    )


def stream_lapse_alerts(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    settings: TenantSettings = DEFAULT_SETTINGS,
    interval: str | None = None,
) -> DataFrame:
    """Maintain lapse alerts, opened when a customer becomes Inactive and closed by their next order.

    The table stores a few order timestamps per customer and cycle, each with the gap that follows it. Each
    batch recomputes the gaps for its customers, so a late-arriving order within a gap retracts or corrects
    the alert. ``read_lapse_alerts`` evaluates open gaps against the reference time.
    """
    output = resolve_output_dir(spark, output)
    lapse_days, stream_dir = _resolve_lapse_days_and_dir(output, settings)
    spans_table = StoredTable(spark, f"{stream_dir}/spans")

    def upsert_spans(orders: DataFrame, batch_id: int) -> None:
        merge_by_key(
            spans_table,
            orders_to_spans(orders, lapse_days),
            ["profile_id"],
            merge_spans,
            batch=batch_id,
        )

    run_stream(
        _stream_orders(spark, source).select("profile_id", "processed_at"),
        stream_dir,
        upsert_spans,
        interval,
    )
    return read_lapse_alerts(spark, output, settings)


def read_lapse_alerts(
    spark: SparkSession, output: str, settings: TenantSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the alerts as of the latest ``stream_lapse_alerts`` batch."""
    lapse_days, stream_dir = _resolve_lapse_days_and_dir(output, settings)
    return find_lapses(StoredTable(spark, f"{stream_dir}/spans").read(), lapse_days)


def _resolve_lapse_days_and_dir(
    output: str, settings: TenantSettings
) -> tuple[int, str]:
    """Return the inactivity threshold in days and the stream directory for that threshold."""
    lapse_days = max(settings.expected_cycle_days, 0) + 1
    return lapse_days, f"{output}/lapse_stream/{lapse_days}_days"


def _stream_orders(spark: SparkSession, source: Source) -> DataFrame:
    return parse_orders(
        Catalog(spark, source).stream("shop_orders", *RAW_ORDER_COLUMNS)
    )
