"""Write and read a corpus as compressed token files in parallel.

Spark sorts the documents by id, and each task encodes its range partition in the format defined in
``token_format``. The manifest is a Parquet table that Spark commits last; only the files it lists
belong to the corpus. It also determines each file's offset in the global token stream.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    floor,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)

from patronlens.files import Location
from patronlens.llm.storage import (
    part_file_name,
    parse_partition_id,
    require_empty_folder,
)
from patronlens.llm.texts import Batches, map_batches
from patronlens.llm.token_format import BLOCK_TOKENS, TokenFile, write_token_file
from patronlens.llm.tokenizing import (
    EncodedBatch,
    encode_batches,
    serialise_token_ids,
    select_id_and_text,
    broadcast_file,
)
from patronlens.operators.frames import get_parallelism

TOKENS_PER_FILE = 1 << 24
TOKENS_PER_READ = 1 << 22
TASKS_PER_GROUP = 1000

_MANIFEST_SCHEMA = "file string, n_documents bigint, n_tokens bigint, n_bytes bigint"


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    file_tokens: int = TOKENS_PER_FILE,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Write each document's token ids, followed by ``end_id``, to a new shared folder and return the manifest.

    Documents are sorted by ascending integer id, with nulls last and ties broken by text hash. Texts are
    not truncated, null text is treated as empty, duplicate rows are kept, and other columns are ignored.
    Empty input produces no files. Files roll over at the first document boundary after ``file_tokens``.
    """
    spark = documents.sparkSession
    folder = require_empty_folder(spark, folder)
    definition = broadcast_file(tokenizer_path)

    def write_partition(batches: Batches) -> Batches:
        encoded = encode_batches(batches, definition.value, end_id)
        for file_index, (doc_ids, lengths, tokens) in enumerate(
            _batch_into_files(encoded, file_tokens)
        ):
            name = part_file_name(file_index, ".rans")
            size = write_token_file(
                f"{folder}/{name}", doc_ids, lengths, tokens, block_tokens
            )
            manifest_row = {
                "file": name,
                "n_documents": len(lengths),
                "n_tokens": len(tokens),
                "n_bytes": size,
            }
            yield pa.RecordBatch.from_pylist([manifest_row])

    texts = select_id_and_text(documents, id_column, text_column)
    # Use the input partition id as the last sort key so that duplicates of one row can span several tasks.
    keyed = texts.withColumns(
        {"text_hash": xxhash64("text"), "origin": spark_partition_id()}
    )
    sorted_texts = keyed.orderBy(
        asc_nulls_last("doc_id"), "text_hash", "origin"
    ).select("doc_id", "text")
    map_batches(sorted_texts, write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )
    return read_token_manifest(spark, folder)


def read_token_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per ``file`` with its sizes and ``start``, the token count of all preceding files.

    The running total is computed per group of ``TASKS_PER_GROUP`` tasks (the ``shelf`` column), so only
    the group totals are shuffled to a single partition.
    """
    files = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    grouped_files = files.withColumn(
        "shelf", floor(parse_partition_id("file") / TASKS_PER_GROUP)
    )
    group_totals = grouped_files.groupBy("shelf").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    group_offsets = group_totals.select(
        "shelf", _sum_preceding_tokens(Window.orderBy("shelf")).alias("shelf_start")
    )
    start = col("shelf_start") + _sum_preceding_tokens(
        Window.partitionBy("shelf").orderBy("file")
    )
    return grouped_files.join(group_offsets, "shelf").select(
        *files.columns, start.alias("start")
    )


def read_token_files(
    spark: SparkSession, folder: str, read_tokens: int = TOKENS_PER_READ
) -> DataFrame:
    """Return each stored document's ``doc_id``, ``start`` offset in the token stream, ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers. Each file is decoded in splits of about
    ``read_tokens`` tokens, distributed across tasks. A corrupt file raises ``CorruptFileError``.
    """
    folder = Location(spark, folder).qualified

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            for split in batch.to_pylist():
                token_file = TokenFile(f"{folder}/{split['file']}")
                start, end = np.searchsorted(
                    token_file.offsets[:-1],
                    [split["first"], split["first"] + read_tokens],
                )
                offsets = token_file.offsets[start : end + 1]
                documents = {
                    "doc_id": token_file.doc_ids[start:end],
                    "start": split["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": serialise_token_ids(
                        token_file.tokens(offsets[0], offsets[-1]), np.diff(offsets)
                    ),
                }
                yield pa.RecordBatch.from_pydict(documents)

    split_offsets = sequence(lit(0), col("n_tokens") - 1, lit(read_tokens))
    splits = read_token_manifest(spark, folder).select(
        "file", "start", explode(split_offsets).alias("first")
    )
    repartitioned = splits.repartition(get_parallelism(spark))
    return map_batches(
        repartitioned,
        read_partition,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _sum_preceding_tokens(window: WindowSpec) -> Column:
    return F.sum("n_tokens").over(window) - col("n_tokens")


def _batch_into_files(
    encoded: Iterable[EncodedBatch], file_tokens: int
) -> Iterator[EncodedBatch]:
    buffer, remaining = [], file_tokens
    for doc_ids, lengths, tokens in encoded:
        while len(tokens) >= remaining:
            ends = np.cumsum(lengths)
            n_docs = np.searchsorted(ends, remaining) + 1
            buffer.append(
                (doc_ids[:n_docs], lengths[:n_docs], tokens[: ends[n_docs - 1]])
            )
            doc_ids = doc_ids[n_docs:]
            lengths = lengths[n_docs:]
            tokens = tokens[ends[n_docs - 1] :]
            yield _drain_buffer(buffer)
            remaining = file_tokens
        buffer.append((doc_ids, lengths, tokens))
        remaining -= len(tokens)
    if remaining < file_tokens:
        yield _drain_buffer(buffer)


def _drain_buffer(buffer: list[EncodedBatch]) -> EncodedBatch:
    doc_ids, lengths, tokens = zip(*buffer, strict=True)
    buffer.clear()
    return pa.concat_arrays(doc_ids), np.concatenate(lengths), np.concatenate(tokens)
