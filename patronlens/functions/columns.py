"""General helpers for writing aggregations and reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, try_divide


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def sum_columns(*names: str) -> list[Column]:
    """Sum each column under its original name, for rolling up partial aggregates."""
    return [F.sum(name).alias(name) for name in names]


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two numeric columns as doubles, returning null if ``denominator`` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def grand_total(name: str) -> Column:
    """Sum a column over all rows. Uses a single-partition window, so only suitable for small reports."""
    return F.sum(name).over(Window.partitionBy())


def ascending_nulls_last(*columns: Column) -> Column:
    """Build a nulls-last sort key for ``min_by``, which picks a group's first row with map-side aggregation."""
    return struct(*[field for column in columns for field in (column.isNull(), column)])
