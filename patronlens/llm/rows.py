"""Filter full document rows using keys selected on a narrow projection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, concat_ws, xxhash64
from pyspark.sql.types import NumericType, StringType

from patronlens.scratch import materialize

# A hash join cannot spill, so use it only when the build side has at most this many keys per task.
KEYS_PER_TASK = 2_000_000


def row_hash(df: DataFrame) -> Column:
    """Hash all columns to distinguish rows with duplicate or null ids."""
    hash_inputs = []
    for field in df.schema:
        column = _quoted_column(field.name)
        is_numeric_or_string = isinstance(field.dataType, (NumericType, StringType))
        hash_inputs += [
            column if is_numeric_or_string else column.cast("string"),
            column.isNull(),
        ]
    return xxhash64(*hash_inputs)


def select_rows_by_key(
    df: DataFrame, all_keys: DataFrame, selected_keys: DataFrame, id_column: str
) -> DataFrame:
    """Return one full row of ``df`` for each (``doc_id``, ``row_hash``) pair in ``selected_keys``.

    ``all_keys`` holds these two columns for every row and is used to find the rows to drop. The texts are
    shuffled once and hash anti-joined against those keys without a sort. They are sorted only if duplicate
    rows exist, to deduplicate before the shuffle and avoid hot keys.
    """
    join_key = _unique_column_name(df, "row_key")
    flagged_keys = all_keys.selectExpr(
        "doc_id", "row_hash", "1 AS copies", "false AS stays"
    ).union(
        selected_keys.selectExpr("doc_id", "row_hash", "0 AS copies", "true AS stays")
    )
    key_stats = flagged_keys.groupBy("doc_id", "row_hash").agg(
        F.sum("copies").alias("copies"), bool_or("stays").alias("stays")
    )
    key_expr = _row_key(col("doc_id"), col("row_hash")).alias(join_key)
    affected_keys = materialize(
        key_stats.filter("copies > 1 OR NOT stays").select(key_expr, "copies", "stays")
    )
    n_dropped, n_duplicated = affected_keys.selectExpr(
        "count_if(NOT stays)", "count_if(copies > 1)"
    ).first()

    keyed_df = df.withColumn(join_key, _row_key(col(id_column), row_hash(df)))
    deduplicated_df = keyed_df.dropDuplicates([join_key]) if n_duplicated else keyed_df
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_hint = "shuffle_hash" if n_dropped <= n_partitions * KEYS_PER_TASK else "merge"
    return deduplicated_df.join(
        affected_keys.filter("NOT stays").select(join_key).hint(join_hint),
        join_key,
        "left_anti",
    ).drop(join_key)


def _row_key(doc_id: Column, content_hash: Column) -> Column:
    """Build a non-null join key from the document id and content hash."""
    return concat_ws(":", content_hash, doc_id.cast("string"))


def _unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _quoted_column(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")
