"""Global row numbering and ranking without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from patronlens.functions.columns import grand_total
from patronlens.operators.joins import join_group_summary
from patronlens.scratch import materialize


def with_global_position(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add ``position``, the zero-based row index in sort order, and ``positions``, the total row count.

    Each range partition is numbered independently; only partition sizes are summed in a single task.
    End ``order_by`` with a unique key so that a skewed value can span multiple partitions.
    """
    index_columns = {
        "sort_range": spark_partition_id(),
        "number": monotonically_increasing_id(),
    }
    indexed = materialize(df.orderBy(*order_by).withColumns(index_columns))
    partition_stats = indexed.groupBy("sort_range").agg(
        count("*").alias("size"), F.min("number").alias("first_number")
    )
    preceding_rows = F.sum("size").over(Window.orderBy("sort_range")) - col("size")
    offsets = partition_stats.select(
        "sort_range",
        (preceding_rows - col("first_number")).alias("shift"),
        grand_total("size").alias("positions"),
    )
    joined = join_group_summary(indexed, offsets, ["sort_range"])
    return joined.select(
        *df.columns, (col("number") + col("shift")).alias("position"), "positions"
    )


def top_n_per_group(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows per group, ranked from 1 in ``rank_col``, without shuffling a group to one task."""
    # Up to this threshold, Spark applies the limit within each partition before the shuffle.
    if limit <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            rank_col,
            row_number().over(Window.partitionBy(group_col).orderBy(*order_by)),
        )
    else:
        indexed = with_global_position(df, group_col, *order_by)
        offsets = indexed.groupBy(group_col).agg(
            F.min("position").alias("first_position")
        )
        ranked = join_group_summary(indexed, offsets, [group_col]).withColumn(
            rank_col, expr("position - first_position + 1")
        )
    return ranked.filter(col(rank_col) <= limit).select(
        *df.columns, col(rank_col).cast("int")
    )
