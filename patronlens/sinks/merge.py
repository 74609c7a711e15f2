"""Incrementally merge batches into a stored aggregate table, and look up stored rows by a batch's keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    broadcast,
    col,
    expr,
    lit,
    unix_date,
    width_bucket,
)

from patronlens.scratch import materialize, scratch_scope
from patronlens.sinks.table import StoredTable

Combine = Callable[[DataFrame], DataFrame]

# Number of 64-bit words in the bitmap of a batch's key hashes. Bounds the broadcast size.
BITMAP_WORDS = 1 << 20
KEY_RANGES = 32


def merge_all(
    table: StoredTable, rows: DataFrame, combine: Combine, **metadata: object
) -> None:
    """Overwrite the table with ``combine`` applied to the union of the stored and new rows."""
    table.replace(
        combine(table.read().unionByName(rows) if table.exists else rows), **metadata
    )


def merge_by_key(
    table: StoredTable,
    rows: DataFrame,
    keys: Sequence[str],
    combine: Combine,
    **metadata: object,
) -> None:
    """Merge like ``merge_all``, where ``combine`` is a per-key aggregation that can be applied incrementally.

    Only stored rows matching the batch's keys are shuffled, re-aggregated and upserted.
    """
    if table.has_batch(metadata.get("batch")):
        return
    with scratch_scope():
        if table.exists:
            batch_aggregates = materialize(combine(rows))
            rows = rows_concerning(batch_aggregates, table, keys).unionByName(
                batch_aggregates
            )
        table.upsert(combine(rows), keys, **metadata)


def rows_concerning(
    batch: DataFrame, table: StoredTable, keys: Sequence[str]
) -> DataFrame:
    """Return all stored rows whose key appears in ``batch``, possibly with a few false positives.

    Stored rows are never shuffled, regardless of batch size. Range predicates on the first key column enable
    file skipping, and a bitmap of key hashes filters the remaining rows. ``batch`` is read several times.
    """
    in_range = _build_range_filter(batch, keys[0])
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = expr(f"pmod({key_hash}, {BITMAP_WORDS})")
    bit_mask = expr(f"shiftleft(1L, int({key_hash} >>> 58))")
    bitmap = broadcast(
        batch.groupBy(word_index.alias("word")).agg(bit_or(bit_mask).alias("bits"))
    )
    in_bitmap = (col("word") == word_index) & (col("bits").bitwiseAND(bit_mask) != 0)
    return table.read(
        narrow=lambda rows: rows.filter(in_range).join(bitmap, in_bitmap, "left_semi")
    )


def _build_range_filter(batch: DataFrame, column_name: str) -> Column:
    """Build a filter covering the batch's values with multiple ranges, so one late row does not defeat file skipping."""
    key = col(column_name)
    numeric_key = (
        unix_date(key) if dict(batch.dtypes)[column_name] == "date" else key
    ).try_cast("double")
    min_key, max_key = batch.agg(F.min(numeric_key), F.max(numeric_key)).first()
    bucket = width_bucket(
        numeric_key,
        lit(min_key).cast("double"),
        lit(max_key).cast("double"),
        KEY_RANGES,
    )
    ranges = (
        batch.groupBy(bucket)
        .agg(F.min(key), F.max(key), bool_or(key.isNull()))
        .collect()
    )
    predicates = [
        key.between(lit(low), lit(high)) | (key.isNull() & has_null)
        for _, low, high, has_null in ranges
    ]
    return reduce(or_, predicates, lit(False))
