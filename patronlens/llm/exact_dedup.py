"""Exact deduplication by tree-merging sorted runs of digests. Uses only built-in Spark functions.

Every input partition starts as one run, sorted by digest. Each round merges ``fan_in`` adjacent runs,
as in a binomial tree of that radix, and keeps only the top-ranked row for each text. This bounds skew:
even a text duplicated in every partition costs a task at most ``fan_in`` entries. A merged run is itself
partitioned by digest, so tasks stay balanced up to the root.

To guard against digest collisions, entries merge only when two independently computed values also
match: the byte length and a second hash of the text. This avoids shuffling the texts themselves. With
``compare_texts`` the texts are shuffled and compared byte for byte at every level.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    xxhash64,
)

from patronlens.errors import SettingsError
from patronlens.llm.rows import select_rows_by_key, row_hash
from patronlens.llm.texts import WHITESPACE, text_or_empty
from patronlens.operators.joins import lookup_join
from patronlens.scratch import materialize

FAN_IN = 16

_DEDUP_KEY_COLUMNS = ("digest", "n_bytes", "witness")


def sha256(data: Column) -> Column:
    return unhex(sha2(data, 256))


def exact_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    fan_in: int = FAN_IN,
    digest: Callable[[Column], Column] = sha256,
    compare_texts: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the text ``digest`` for every row.

    Texts are duplicates if they match after removing ASCII whitespace; null is treated as empty. Each group
    keeps the row with the most code points, breaking ties by smallest id with nulls last.
    Exactly one row per group is ``kept``, even among identical rows. Other columns are ignored, and
    empty input returns no rows.
    """
    ranked_df = _rank_texts(
        documents, id_column, text_column, tie_break=monotonically_increasing_id()
    )
    entries = _build_digest_entries(ranked_df, digest, compare_texts)
    duplicate_groups = materialize(
        _merge_runs(entries, fan_in).filter("group_size > 1")
    )
    document_keys = entries.select(*_DEDUP_KEY_COLUMNS, col("best").alias("own"))
    joined_df = lookup_join(
        document_keys,
        duplicate_groups,
        _DEDUP_KEY_COLUMNS,
        "left",
        key_size="group_size",
    )
    canonical = coalesce("best", "own")
    return joined_df.select(
        "own.doc_id",
        canonical["doc_id"].alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (canonical["tie_break"] == col("own.tie_break")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    fan_in: int = FAN_IN,
    compare_texts: bool = False,
) -> DataFrame:
    """Deduplicate documents by text using the rules of ``exact_duplicates``, preserving all columns."""
    entries = _build_digest_entries(
        _rank_texts(documents, id_column, text_column, row_hash(documents)),
        sha256,
        compare_texts,
    )
    key_columns = ("best.doc_id", col("best.tie_break").alias("row_hash"))
    return select_rows_by_key(
        documents,
        entries.select(*key_columns),
        _merge_runs(entries, fan_in).select(*key_columns),
        id_column,
    )


def _rank_texts(
    documents: DataFrame, id_column: str, text_column: str, tie_break: Column
) -> DataFrame:
    """Return each row's ``run``, normalised text (``bare``) and sort key (``best``). The duplicate with the lowest key is kept."""
    text = text_or_empty(text_column)
    doc_id = col(id_column)
    sort_key = struct(
        (-length(text)).alias("shortness"),
        doc_id.isNull().alias("lacks_id"),
        doc_id.alias("doc_id"),
        tie_break.alias("tie_break"),
    )
    normalised_text = regexp_replace(text, f"{WHITESPACE}+", "").cast("binary")
    return documents.select(
        spark_partition_id().alias("run"),
        normalised_text.alias("bare"),
        sort_key.alias("best"),
    )


def _build_digest_entries(
    ranked_df: DataFrame, digest: Callable[[Column], Column], compare_texts: bool
) -> DataFrame:
    """Replace each row's text with its deduplication key and materialize the result."""
    normalised_text = col("bare")
    collision_check = normalised_text if compare_texts else xxhash64(normalised_text)
    key_columns = {
        "digest": digest(normalised_text),
        "n_bytes": octet_length(normalised_text),
        "witness": collision_check,
    }
    return materialize(ranked_df.withColumns(key_columns).drop("bare"))


def _merge_runs(entries: DataFrame, fan_in: int) -> DataFrame:
    """Merge all runs into one, returning the ``best`` row and ``group_size`` for each distinct text."""
    if fan_in < 2:
        raise SettingsError("fan_in", "must be at least 2")
    (max_run_id,) = entries.agg(F.max("run")).first()
    runs = _merge_round(entries.withColumn("group_size", lit(1)), fan_in)
    partitions_per_run = fan_in
    while partitions_per_run <= (max_run_id or 0):
        runs = _merge_round(runs, fan_in)
        partitions_per_run = partitions_per_run * fan_in
    return runs.drop("run")


def _merge_round(runs: DataFrame, fan_in: int) -> DataFrame:
    """Merge each group of ``fan_in`` adjacent runs into their parent run, in digest order.

    This is a sort aggregation on both sides of the shuffle: the map side pre-aggregates its sorted run,
    and the reduce side holds one key at a time.
    """
    sorted_runs = runs.withColumn(
        "run", expr(f"run DIV {fan_in}")
    ).sortWithinPartitions("run", *_DEDUP_KEY_COLUMNS)
    return sorted_runs.groupBy("run", *_DEDUP_KEY_COLUMNS).agg(
        F.min("best").alias("best"), F.sum("group_size").alias("group_size")
    )
