"""Tests for source table resolution and schema validation."""

from datetime import datetime

import pytest
from pyspark.sql.functions import concat, lit

from patronlens import Warehouse, plans
from patronlens.errors import SourceError
from patronlens.event_kinds import ACTION_TABLES
from patronlens.operators.events import PROFILE_COLUMNS, action_columns
from patronlens.operators.orders import RAW_ORDER_COLUMNS
from patronlens.sources import SCHEMAS, Catalog
from patronlens.sources.schemas import KEY
from tests.support import assert_same_rows, collect_rows, session_conf


def test_missing_table_fails_fast_with_table_name(spark, tiny_data):
    with pytest.raises(SourceError, match=r"push_outs.*PATH_NOT_FOUND"):
        plans.customer_segments(
            spark, Warehouse(tiny_data, tables={"push_outs": "nowhere"})
        )


def test_corrupt_table_raises_with_table_name(spark, tmp_path):
    # Simulate corruption by writing plain text instead of Parquet.
    (tmp_path / "shop_orders.parquet").write_text("this is no table at all")
    with pytest.raises(SourceError, match="shop_orders"):
        plans.orders_typed(spark, str(tmp_path))


def test_missing_column_or_type_mismatch_raises_with_column_name(spark, tmp_path):
    spark.sql("SELECT 1 AS ID, 'yes' AS tenant_admin").write.parquet(
        f"{tmp_path}/member_profiles.parquet"
    )
    catalog = Catalog(spark, str(tmp_path))
    assert catalog.read("member_profiles", "id").dtypes == [("id", "bigint")]
    with pytest.raises(SourceError, match="'member_profiles' lacks column 'email'"):
        catalog.read("member_profiles", "email")
    with pytest.raises(SourceError, match="column 'tenant_admin' as string"):
        catalog.read("member_profiles", "tenant_admin")


def test_reads_zoned_timestamps_as_utc_and_preserves_numeric_prices(spark, tmp_path):
    timestamp_literal = "TIMESTAMP '2025-03-04 23:30:00Z'"
    query = f"SELECT 1 id, 2 profile_id, {timestamp_literal} processed_at, 1.5e7 current_total_price, {timestamp_literal} loaded_at"
    spark.sql(query).write.parquet(f"{tmp_path}/shop_orders.parquet")
    expected_utc = datetime(2025, 3, 4, 23, 30)
    with session_conf(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert collect_rows(plans.orders_typed(spark, str(tmp_path))) == [
            (1, 2, expected_utc, 15_000_000)
        ]
        assert collect_rows(
            Catalog(spark, str(tmp_path)).read("shop_orders", "loaded_at")
        ) == [(expected_utc,)]


def test_orc_catalog_and_jdbc_sources_match_parquet(spark, tiny_data, tmp_path):
    orders_df = Catalog(spark, tiny_data).read("shop_orders", *RAW_ORDER_COLUMNS)
    url = f"jdbc:derby:memory:{tmp_path.name};create=true"
    orders_df.write.orc(f"{tmp_path}/shop_orders.orc")
    orders_df.write.saveAsTable("default.sales")
    orders_df.write.jdbc(url, "app.shop_orders")
    expected = collect_rows(plans.orders_typed(spark, tiny_data))
    for warehouse in (
        Warehouse(str(tmp_path), "orc"),
        Warehouse("default", "table", tables={"shop_orders": "sales"}),
        Warehouse("app", "jdbc", options={"url": url}),
    ):
        assert_same_rows(collect_rows(plans.orders_typed(spark, warehouse)), expected)


def test_customer_segments_accepts_string_keys_without_tenant_id_or_loaded_at(
    spark, tiny_data, tmp_path
):
    required = {
        "shop_orders": RAW_ORDER_COLUMNS,
        "member_profiles": PROFILE_COLUMNS,
        "contest_entries": ["id"],
    }
    for table, columns in (
        required | {table: action_columns(table) for table in ACTION_TABLES}
    ).items():
        string_keys = {
            name: concat(lit("k-"), name)
            for name in columns
            if SCHEMAS[table][name] == KEY
        }
        source_df = Catalog(spark, tiny_data).read(table, *columns)
        source_df.withColumns(string_keys).write.parquet(f"{tmp_path}/{table}.parquet")
    expected = [
        (f"k-{key}", *rest)
        for key, *rest in collect_rows(plans.customer_segments(spark, tiny_data))
    ]
    assert_same_rows(
        collect_rows(plans.customer_segments(spark, str(tmp_path))), expected
    )
