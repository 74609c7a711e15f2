"""Skew-aware joins for data where one key, such as a point-of-sale account, has a large share of the rows."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
)

from patronlens.operators.frames import get_parallelism
from patronlens.scratch import materialize

# Session config for the minimum row count of a hot key.
HOT_KEY_ROWS_CONF = "spark.patronlens.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 1000
# Row counts per key are estimated by sampling. This is the expected sample size for the smallest hot key.
SAMPLES_PER_HOT_KEY = 20
# Salted keys are hash-partitioned, so many salts per task are needed to balance the load.
SALTS_PER_TASK = 16


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the frame's estimated size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        threshold >= 0
        and int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, float]:
    """Map each hot key's hash to its estimated load in tasks. A hot key has at least half an average task's rows.

    The threshold depends on cluster parallelism, so the number of hot keys is at most twice the parallelism.
    Costs one pass over the key columns. The estimate affects only partitioning, never query results.
    """
    fraction = min(1.0, SAMPLES_PER_HOT_KEY / _get_min_hot_key_rows(df))
    sample = df.select(xxhash64(*keys).alias("key_hash")).sample(fraction, seed=0)
    return _collect_hot_keys(
        sample.groupBy("key_hash").agg((count("*") / fraction).alias("size"))
    )


def is_hot_key(keys: Sequence[str], hashes: Iterable[int]) -> Column:
    """Return a predicate matching rows whose key hash is among the ``hashes`` from ``find_hot_keys``."""
    hash_literals = ", ".join(f"{key_hash}L" for key_hash in sorted(hashes))
    return (
        expr(f"xxhash64({', '.join(keys)}) IN ({hash_literals})")
        if hash_literals
        else lit(False)
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    key_size: str | None = None,
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``lookup`` with few rows per key.

    A small lookup is broadcast. Otherwise each hot key is salted in proportion to its size, and only
    those keys' lookup rows are replicated. ``how`` must be inner or any left join. If ``key_size``
    names a lookup column with each key's row count, ``df`` is not scanned to find hot keys.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(on), how)
    # Cast join keys to matching types, since the hash depends on the data type.
    lookup = lookup.withColumns(
        {key: col(key).try_cast(df.schema[key].dataType) for key in on}
    )
    if key_size:
        hot_keys = _collect_hot_keys(
            lookup.select(xxhash64(*on).alias("key_hash"), col(key_size).alias("size"))
        )
    else:
        hot_keys = find_hot_keys(df, on)
    if not hot_keys:
        return df.join(lookup, list(on), how)
    num_salts = _salts_per_key(on, hot_keys)
    salted_df = df.withColumn("salt", _deterministic_salt(df, num_salts))
    salted_lookup = lookup.withColumn("salt", explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(salted_lookup, [*on, "salt"], how).drop("salt")


def join_group_summary(
    df: DataFrame, summary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join ``df`` to ``summary``, which has one row per group and is computed only once.

    Without grouping keys, the single summary row is collected and its values are added as literals.
    """
    if by:
        return lookup_join(df, materialize(summary), by)
    # Cast to string so timestamps and decimals round-trip through Python unchanged.
    (summary_row,) = summary.selectExpr(
        *[f"CAST({name} AS string)" for name in summary.columns]
    ).collect()
    literals = {
        name: lit(value).cast(dtype)
        for (name, dtype), value in zip(summary.dtypes, summary_row, strict=True)
    }
    return df.withColumns(literals)


def _get_min_hot_key_rows(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))


def _collect_hot_keys(key_counts: DataFrame) -> dict[int, float]:
    total_rows = key_counts.select(F.sum("size")).scalar()
    task_load = try_divide(
        col("size") * get_parallelism(key_counts.sparkSession), total_rows
    )
    candidates = key_counts.filter(
        col("size") >= _get_min_hot_key_rows(key_counts)
    ).select("key_hash", task_load.alias("tasks"))
    return dict(candidates.filter("tasks >= 0.5").collect())


def _salts_per_key(keys: Sequence[str], hot_keys: Mapping[int, float]) -> Column:
    """Return each key's salt count: 1 unless hot. Counts round up to a power of two so few IN predicates are needed."""
    hashes_by_salt_count = defaultdict(list)
    for key_hash, task_load in hot_keys.items():
        hashes_by_salt_count[
            2 ** math.ceil(math.log2(task_load * SALTS_PER_TASK))
        ].append(key_hash)
    return coalesce(
        *[
            when(is_hot_key(keys, hashes), num_salts)
            for num_salts, hashes in hashes_by_salt_count.items()
        ],
        lit(1),
    )


def _deterministic_salt(df: DataFrame, num_salts: Column) -> Column:
    """Return a salt in ``[0, num_salts)`` that is stable across task retries.

    The input partition ID is included so that exact duplicate rows are also spread across salts.
    """
    return pmod(
        F.hash(*df.columns).cast("bigint") + spark_partition_id(), num_salts
    ).cast("int")
