"""Catalog readers for the input DataFrames shared by most plans and jobs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from patronlens.event_kinds import ACTION_TABLES
from patronlens.operators.events import (
    PROFILE_COLUMNS,
    Community,
    action_columns,
    count_entries,
    filter_eligible_members,
    union_actions,
)
from patronlens.operators.history import (
    aggregate_orders_by_period,
    build_segment_snapshots,
)
from patronlens.operators.orders import (
    RAW_ORDER_COLUMNS,
    compute_customer_metrics,
    limit_orders,
    aggregate_orders,
    parse_orders,
)
from patronlens.operators.segments import with_settings
from patronlens.scratch import materialize
from patronlens.settings import DEFAULT_SETTINGS, TenantSettings
from patronlens.sources import Catalog

COMMUNITY_TABLES = ("member_profiles", *ACTION_TABLES, "contest_entries")


def read_orders(catalog: Catalog, *extra_columns: str) -> DataFrame:
    return parse_orders(catalog.read("shop_orders", *RAW_ORDER_COLUMNS, *extra_columns))


def read_buyers(catalog: Catalog) -> DataFrame:
    """Return the distinct non-null ``profile_id`` values of all orders, including unparseable ones."""
    return (
        catalog.read("shop_orders", "profile_id")
        .filter("profile_id IS NOT NULL")
        .distinct()
    )


def read_customers(
    catalog: Catalog,
    settings: TenantSettings = DEFAULT_SETTINGS,
    order_limit: int | None = None,
    analysis_time: datetime | None = None,
) -> DataFrame:
    """Return per-customer metrics with the settings added as columns. Orders are scanned once."""
    orders = read_orders(catalog)
    if order_limit is not None:
        orders = limit_orders(orders, order_limit)
    return build_customers(orders, settings, analysis_time)


def build_customers(
    orders: DataFrame, settings: TenantSettings, analysis_time: datetime | None = None
) -> DataFrame:
    return with_settings(
        compute_customer_metrics(
            materialize(aggregate_orders(orders)), analysis_time=analysis_time
        ),
        settings,
    )


def read_snapshots(
    catalog: Catalog, dates: Sequence[date], settings: TenantSettings
) -> DataFrame:
    return build_segment_snapshots(
        aggregate_orders_by_period(read_orders(catalog), dates), dates, settings
    )


def read_members(catalog: Catalog, *columns: str) -> DataFrame:
    return filter_eligible_members(
        catalog.read("member_profiles", "id", "tenant_admin", *columns), *columns
    )


def read_action_tables(catalog: Catalog, *extra_columns: str) -> dict[str, DataFrame]:
    catalog.open(ACTION_TABLES)
    return {
        table: catalog.read(table, *action_columns(table), *extra_columns)
        for table in ACTION_TABLES
    }


def read_actions(catalog: Catalog) -> DataFrame:
    return union_actions(read_action_tables(catalog))


def read_community(catalog: Catalog, *extra_profile_columns: str) -> Community:
    catalog.open(COMMUNITY_TABLES)
    return Community(
        profiles=catalog.read(
            "member_profiles", *PROFILE_COLUMNS, *extra_profile_columns
        ),
        actions=read_actions(catalog),
        entries=count_entries(catalog.read("contest_entries", "id")),
    )
