"""Test helpers for comparing results, running reference SQL, overriding Spark config and injecting failures."""

from __future__ import annotations

import math
import uuid
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb

from patronlens.definitions import get_sql_definition, prepend_definitions
from patronlens.event_kinds import ACTION_TABLES
from patronlens.files import Location
from patronlens.sources import SCHEMAS

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(source_dir, projections=None):
    """Open a DuckDB connection with a view per source table; ``projections`` overrides SELECT lists by table."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(source_dir) / f"{table}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table} AS SELECT {(projections or {}).get(table, '*')} FROM '{files}'"
        )
    return connection


def fetch_sql_rows(source_dir, query, projections=None):
    """Run a query against the source tables and SQL definitions and return its rows."""
    with connect_duckdb(source_dir, projections) as connection:
        return connection.sql(prepend_definitions(query)).fetchall()


def copy_tables_as_of(source_dir, as_of, target_dir):
    """Copy the source tables, excluding orders and actions that are undated or dated after ``as_of``."""
    orders_query = f"SELECT * EXCLUDE (order_time, order_price) FROM parsed_orders WHERE order_time::DATE <= '{as_of}'"
    queries = {
        table: f"SELECT * FROM {table} WHERE created_at::DATE <= '{as_of}'"
        for table in ACTION_TABLES
    }
    queries["shop_orders"] = prepend_definitions(orders_query)
    Path(target_dir).mkdir(exist_ok=True)
    with connect_duckdb(source_dir) as connection:
        for table in SCHEMAS:
            connection.execute(
                f"COPY ({queries.get(table, f'FROM {table}')}) TO '{Path(target_dir) / table}.parquet'"
            )
    return str(target_dir)


def collect_rows(df):
    """Collect all rows as tuples, using Arrow to avoid converting timestamps to the local time zone."""
    return list(
        zip(*[column.to_pylist() for column in df.toArrow().columns], strict=True)
    )


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} differs from {expected_row}"


def assert_matches_sql(df, source_dir, query):
    with connect_duckdb(source_dir) as connection:
        expected = connection.sql(query)
        expected_types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types, strict=True))
        assert_same_rows(collect_rows(df), expected.fetchall())


def assert_matches_definition(df, source_dir, name):
    assert_matches_sql(df, source_dir, get_sql_definition(name))


@contextmanager
def session_conf(spark, settings):
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stop_before_commit(path_part=""):
    """Raise ``Stopped`` after data is staged, just before writing a commit whose path contains ``path_part``."""
    original_create_text = Location.create_text

    def create_text_or_raise(location, text):
        if path_part in location.path:
            raise Stopped
        return original_create_text(location, text)

    with mock.patch.object(Location, "create_text", create_text_or_raise):
        yield


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-11)
    return actual == expected


def _sort_key(row):
    return [
        (value is None, float(f"{value:.9g}") if isinstance(value, float) else value)
        for value in row
    ]
