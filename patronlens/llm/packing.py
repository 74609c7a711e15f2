"""Pack tokenized documents into as few training sequences as possible, without unnecessary splits.

Packing is planned for the whole corpus from the histogram of piece lengths, which has at most
``capacity`` rows (see ``packing_plan``). Spark then ranks the pieces within each length, and a
piece's rank determines its slot in the plan.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from patronlens.errors import SettingsError
from patronlens.llm.packing_plan import PackingPattern, plan_sequences
from patronlens.llm.rows import row_hash
from patronlens.llm.texts import Batches, map_batches, sizes_to_offsets
from patronlens.llm.tokenizing import (
    encode_batches,
    serialise_token_ids,
    select_id_and_text,
    broadcast_file,
)
from patronlens.operators.frames import get_parallelism, create_small_df
from patronlens.operators.joins import lookup_join
from patronlens.scratch import materialize

# Shards are hash-partitioned, so each task needs many of them to balance the load.
SHARDS_PER_TASK = 16

_SLOT_SCHEMA = "length bigint, first_rank bigint, copies bigint, first_sequence bigint, first_offset bigint"


def cut_pieces(
    documents_df: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split the token ids into pieces.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32).

    Only documents longer than ``capacity`` are split, and every piece except the first is full. A null
    or empty text yields one piece containing only ``end_id``. Duplicate rows and null document ids are
    processed like any others, and other columns are ignored.
    """
    _validate_capacity(capacity)
    tokenizer_broadcast = broadcast_file(tokenizer_path)

    def tokenize_and_split(batches: Batches) -> Batches:
        for doc_ids, token_counts, tokens in encode_batches(
            batches, tokenizer_broadcast.value, end_id
        ):
            n_pieces = -(-token_counts // capacity)
            doc_indices = np.repeat(np.arange(len(token_counts)), n_pieces)
            piece_indices = (
                np.arange(len(doc_indices)) - sizes_to_offsets(n_pieces)[doc_indices]
            )
            ends = (
                token_counts[doc_indices]
                - (n_pieces[doc_indices] - 1 - piece_indices) * capacity
            )
            lengths = np.minimum(ends, capacity)
            pieces = {
                "doc_id": doc_ids.take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids": serialise_token_ids(tokens, lengths),
            }
            yield pa.RecordBatch.from_pydict(pieces)

    texts_df = select_id_and_text(documents_df, id_column, text_column)
    return map_batches(
        texts_df,
        tokenize_and_split,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within that sequence, based on its ``length``.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Existing columns with these two
    names are replaced, and all others are preserved. Duplicate rows each get their own position, and empty
    input returns no rows. Raises ``SettingsError`` if a length is null or outside 1 to ``capacity``.
    """
    _validate_capacity(capacity)
    input_df = pieces_df.drop("sequence_id", "offset")
    length = col("length").cast("bigint").alias("length")
    # Include the input partition id in the hash so that even duplicate rows spread across many shards.
    sort_key = xxhash64(row_hash(input_df), spark_partition_id()).alias("order")
    materialized_df = materialize(
        input_df.select(struct("*").alias("row"), length, sort_key)
    )
    histogram = _compute_length_histogram(materialized_df, capacity)
    slots_df = create_small_df(
        pieces_df.sparkSession,
        _build_slots(plan_sequences(histogram, capacity)),
        _SLOT_SCHEMA,
    )
    slot_struct = struct("first_rank", "copies", "first_sequence", "first_offset")
    slots_by_length_df = slots_df.groupBy("length").agg(
        sort_array(collect_list(slot_struct), asc=False).alias("slots")
    )

    # Safe to broadcast: each length adds at most a few patterns, so the plan's size is bounded by the capacity.
    ranked_df = _rank_within_length(materialized_df, histogram).join(
        broadcast(slots_by_length_df), "length"
    )
    matching_slot = F.filter("slots", lambda slot: slot["first_rank"] <= col("rank"))[0]
    assigned_df = ranked_df.withColumn("slot", matching_slot).select(
        "row", "length", "rank", "slot.*"
    )
    return assigned_df.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
        "first_offset + (rank - first_rank) % copies * length AS offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per ``sequence_id``, with its ``length``, its ``ids`` and the
    ``pieces`` (offset, doc_id, piece) that mark where a model's attention mask should reset.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "piece", "ids")))
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("pieces")
    )
    return sequences_df.select(
        "sequence_id",
        "length",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def _validate_capacity(capacity: int) -> None:
    if capacity < 1:
        raise SettingsError("capacity", "must be at least 1")


def _compute_length_histogram(pieces_df: DataFrame, capacity: int) -> dict[int, int]:
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(pieces_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise SettingsError(
            "capacity",
            f"is {capacity}, but {histogram[None]} pieces have no length from 1 to that",
        )
    return histogram


def _build_slots(patterns: Iterable[PackingPattern]) -> list[tuple[int, ...]]:
    """Build one slot per length in each pattern, recording the rank of the first piece assigned to it."""
    slots = []
    assigned_counts = Counter()
    first_sequence = 0
    for pattern in patterns:
        offset = 0
        for length, copies in pattern.pieces:
            slots.append(
                (length, assigned_counts[length], copies, first_sequence, offset)
            )
            assigned_counts[length] += copies * pattern.sequences
            offset += copies * length
        first_sequence += pattern.sequences
    return slots


def _rank_within_length(pieces_df: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Rank the pieces of each length from 0. Frequent lengths are sharded and ranked per shard to avoid skew."""
    spark = pieces_df.sparkSession
    shard_size = 1 + sum(histogram.values()) // (
        get_parallelism(spark) * SHARDS_PER_TASK
    )
    shard_counts = [
        (length, -(-count // shard_size)) for length, count in histogram.items()
    ]
    with_shard_counts_df = pieces_df.join(
        broadcast(create_small_df(spark, shard_counts, "length bigint, shares bigint")),
        "length",
    )
    sharded_df = with_shard_counts_df.withColumn("share", pmod("order", "shares"))
    shard_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("share")
    ) - col("count")
    offsets_df = materialize(
        sharded_df.groupBy("length", "share").count().withColumn("before", shard_offset)
    )
    numbered_df = sharded_df.withColumn(
        "number",
        row_number().over(Window.partitionBy("length", "share").orderBy("order")),
    )
    joined_df = lookup_join(
        numbered_df, offsets_df, ["length", "share"], key_size="count"
    )
    return joined_df.selectExpr("row", "length", "before + number - 1 AS rank")
