"""Helpers for creating, combining and reshaping DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patronlens.functions.columns import alias_columns


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to saturate the cluster."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def coalesce_to_parallelism(df: DataFrame) -> DataFrame:
    """Cap the partition count at the cluster's parallelism, without a shuffle.

    Per-partition sketches and top-k lists are merged in one task, so the partition count should
    scale with cluster size rather than table size.
    """
    return df.coalesce(get_parallelism(df.sparkSession))


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def explode_variants(
    df: DataFrame, variants: Sequence[Mapping[str, Column]]
) -> DataFrame:
    """Repeat each row once per variant, with the variant's columns added or replaced."""
    structs = [struct(*alias_columns(variant)) for variant in variants]
    passthrough_columns = [name for name in df.columns if name not in variants[0]]
    return df.select(*passthrough_columns, inline(array(*structs)))


def fill_missing_combinations(
    report: DataFrame, fill_columns: Sequence[str], **dimensions: Sequence[object]
) -> DataFrame:
    """Return a report row for every combination of dimension values, filling nulls in ``fill_columns`` with 0."""
    combinations = report.sparkSession.range(1, numPartitions=1)
    for name, values in dimensions.items():
        combinations = combinations.withColumn(name, explode(lit(list(values))))
    return (
        combinations.select(*dimensions)
        .join(report, list(dimensions), "left")
        .fillna(0, list(fill_columns))
    )
