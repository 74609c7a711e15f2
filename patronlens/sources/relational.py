"""Read JDBC tables in parallel over multiple connections."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import IntegralType

DEFAULT_OPTIONS = {"numpartitions": 8, "fetchsize": 10_000, "prefertimestampntz": True}

_PARTITION_OPTIONS = ("partitioncolumn", "lowerbound", "upperbound")


def read_partitioned_table(
    spark: SparkSession, table: str, options: Mapping[str, object]
) -> DataFrame:
    """Read a JDBC table partitioned on ``partitionColumn``, defaulting to ``id`` if it is an integer column.

    Missing bounds are queried from the database. Bounds only determine the partition stride: rows with
    out-of-range or null values are still read.
    """
    lowercase_options = {name.lower(): value for name, value in options.items()}
    partition_column, lower_bound, upper_bound = map(
        lowercase_options.get, _PARTITION_OPTIONS
    )
    unpartitioned_df = _create_jdbc_reader(spark, options).load(dbtable=table)
    id_columns = [
        field.name
        for field in unpartitioned_df.schema
        if field.name.lower() == "id" and isinstance(field.dataType, IntegralType)
    ]
    partition_column = partition_column or next(iter(id_columns), None)
    if partition_column and None in (lower_bound, upper_bound):
        quoted_column = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            lowercase_options["url"]
        ).quoteIdentifier(partition_column)
        min_value, max_value = query_aggregates(
            spark, table, options, f"MIN({quoted_column})", f"MAX({quoted_column})"
        )
        lower_bound = min_value if lower_bound is None else lower_bound
        upper_bound = max_value if upper_bound is None else upper_bound
    if None in (partition_column, lower_bound, upper_bound):
        return unpartitioned_df
    return _create_jdbc_reader(spark, options).load(
        dbtable=table,
        partitionColumn=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
    )


def query_aggregates(
    spark: SparkSession, table: str, options: Mapping[str, object], *aggregates: str
) -> list[str | None]:
    """Compute whole-table aggregates in the database and return the results as strings."""
    select_list = ", ".join(
        f"{aggregate} AS answer{i}" for i, aggregate in enumerate(aggregates)
    )
    result_df = _create_jdbc_reader(spark, options).load(
        query=f"SELECT {select_list} FROM {table}"
    )
    return list(
        result_df.select(
            *[col(name).cast("string") for name in result_df.columns]
        ).collect()[0]
    )


def _create_jdbc_reader(
    spark: SparkSession, options: Mapping[str, object]
) -> DataFrameReader:
    base_options = {
        name.lower(): value
        for name, value in options.items()
        if name.lower() not in _PARTITION_OPTIONS
    }
    return spark.read.format("jdbc").options(**DEFAULT_OPTIONS | base_options)
