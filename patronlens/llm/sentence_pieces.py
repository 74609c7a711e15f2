"""SentencePiece encoding, backed by a cache of distinct words, and decoding.

A model first replaces whitespace with ``▁``. If no piece has that marker after another character,
the text can be split into words (leading markers plus everything up to the next marker) that are
segmented independently. Each distinct word is therefore segmented once, and its token ids are joined
back to every occurrence:

1. Spark counts the corpus slices that contain each distinct word.
2. Words found in multiple slices are segmented once, in parallel, into a broadcast lookup table.
3. Each task adds the missing words to its local cache and looks up every occurrence.

The broadcast table has a size limit; words that do not fit are segmented by each task that needs them.
The texts are never shuffled, so frequent words do not cause data skew.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2, octet_length
from sentencepiece import SentencePieceProcessor

from patronlens.errors import SettingsError
from patronlens.llm.chunks import (
    INT_LIST_TYPE,
    NEW_CHUNK_BYTES,
    MAX_CACHE_BYTES,
    ChunkCache,
    split_into_chunks,
)
from patronlens.llm.long_words import WINDOW_CHARS, encode_in_windows
from patronlens.llm.texts import (
    Batches,
    map_arrays,
    map_batches,
    map_texts,
    iter_text_slices,
    text_or_empty,
    utf8_bytes,
)
from patronlens.llm.tokenizing import broadcast_file
from patronlens.scratch import materialize

WORD_BOUNDARY_MARKER = "▁"
SHARED_CACHE_BYTES = 64 << 20
# Words are counted once per large slice, but all vectorised operations run on small slices.
COUNTED_SLICE_BYTES = 16 << 20
SLICE_BYTES = 2 << 20

# A model is a protobuf message, so appended fields override earlier ones. These bytes patch its
# normalizer_spec to clear precompiled_charsmap and disable add_dummy_prefix and remove_extra_whitespaces.
_NO_NORMALISATION_SPEC = bytes.fromhex("1a06 1200 1800 2000")


def encode_pieces(
    documents: DataFrame,
    model_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    shared_table_bytes: int = SHARED_CACHE_BYTES,
    round_trip: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for every row, matching SentencePiece's encoding of the full text.

    No BOS/EOS tokens are added and sampling is disabled. Null or empty text yields no ids. Duplicate rows
    are preserved, other columns are ignored, and empty input returns no rows. Models with pieces that span
    words are rejected. ``round_trip`` adds the ``decoded`` text in the same pass, avoiding the second
    Python worker per task that ``decode_pieces`` would start.
    """
    model = broadcast_file(model_path)
    _get_segmenter(model.value).require_wordwise_pieces()
    texts = documents.select(
        col(id_column).alias("doc_id"), text_or_empty(text_column).alias("text")
    )
    broadcast_table = documents.sparkSession.sparkContext.broadcast(
        _encode_frequent_words(texts, model, shared_table_bytes).toArrow()
    )

    def encode_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        segmenter = _get_segmenter(model.value)
        cache = ChunkCache(
            segmenter.segment, max(MAX_CACHE_BYTES, 2 * broadcast_table.value.nbytes)
        )
        cache.add(
            broadcast_table.value["word"].combine_chunks(),
            *broadcast_table.value["ids"].chunks,
        )
        for batch in batches:
            for text_slice in iter_text_slices(batch, SLICE_BYTES):
                ids = cache.join(segmenter.marked_words(text_slice))
                decoded = (
                    segmenter.decode(ids)
                    if round_trip
                    else pa.nulls(len(ids), pa.string())
                )
                yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    pieces = map_arrays(
        col("text"), encode_partition, "struct<ids: array<int>, decoded: string>"
    )
    encoded = texts.select("doc_id", pieces.alias("pieces")).select(
        "doc_id", "pieces.*"
    )
    return encoded if round_trip else encoded.drop("decoded")


def decode_pieces(ids: Column | str, model_path: str) -> Column:
    """Decode an array of token ids to text with SentencePiece. Return null for a null array."""
    model = broadcast_file(model_path)

    def decode_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_get_segmenter(model.value).decode, batches)

    return map_arrays(ids, decode_partition, "string")


class Segmenter:
    """Expose a SentencePiece model's normalisation, segmentation and decoding as separate steps."""

    def __init__(self, model: bytes):
        self._processor = SentencePieceProcessor(model_proto=model)
        self._word_processor = SentencePieceProcessor(
            model_proto=model + _NO_NORMALISATION_SPEC
        )

    def require_wordwise_pieces(self) -> None:
        pieces = self._processor.id_to_piece(
            list(range(self._processor.get_piece_size()))
        )
        if WORD_BOUNDARY_MARKER not in pieces or any(
            re.search(f"[^{WORD_BOUNDARY_MARKER}]{WORD_BOUNDARY_MARKER}", piece)
            for piece in pieces
        ):
            raise SettingsError(
                "model_path", "must name a model whose pieces do not span words"
            )

    def marked_words(self, texts: pa.Array) -> pa.LargeListArray:
        data, offsets = utf8_bytes(
            pa.array(
                [self._processor.normalize(text.as_py()).encode() for text in texts]
            )
        )
        first_byte, second_byte, third_byte = WORD_BOUNDARY_MARKER.encode()
        candidates = np.flatnonzero(data == first_byte)
        marker_offsets = candidates[
            (data[candidates + 1] == second_byte) & (data[candidates + 2] == third_byte)
        ]
        is_word_start = np.zeros(len(data), bool)
        is_word_start[marker_offsets[np.diff(marker_offsets, prepend=-4) > 3]] = True
        return split_into_chunks(data, offsets, is_word_start)

    def distinct_words(self, texts: pa.Array) -> pa.Array:
        words_by_slice = [
            self.marked_words(text_slice).values.unique()
            for text_slice in iter_text_slices(texts, SLICE_BYTES)
        ]
        return pa.chunked_array(words_by_slice).unique().cast(pa.string())

    def segment(self, words: list[str]) -> list[Sequence[int]]:
        """Encode normalised words that already have boundary markers. Unigram models require whole words."""
        if max(map(len, words), default=0) <= WINDOW_CHARS or self._is_unigram():
            return self._word_processor.encode(words, num_threads=1)
        return [encode_in_windows(self._word_processor.encode, word) for word in words]

    def decode(self, id_lists: pa.Array) -> pa.Array:
        texts = [
            (
                self._processor.decode(ids.values.to_numpy().tolist())
                if ids.is_valid
                else None
            )
            for ids in id_lists
        ]
        return pa.array(texts, pa.string())

    def _is_unigram(self) -> bool:
        """Detect a unigram model by trying n-best encoding, which no other model type supports."""
        try:
            return bool(self._processor.nbest_encode_as_ids("a", 2))
        except RuntimeError:
            return False


@lru_cache(maxsize=1)
def _get_segmenter(model: bytes) -> Segmenter:
    return Segmenter(model)


def _encode_frequent_words(
    texts: DataFrame, model: Broadcast, max_bytes: int
) -> DataFrame:
    """Return the words that occur in the most slices with their token ids, up to ``max_bytes`` in total."""

    def extract_distinct_words(batches: Batches) -> Batches:
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"], COUNTED_SLICE_BYTES):
                yield pa.RecordBatch.from_pydict(
                    {"word": _get_segmenter(model.value).distinct_words(text_slice)}
                )

    def segment(words: pa.Array) -> pa.Array:
        return pa.array(
            _get_segmenter(model.value).segment(words.to_pylist()), INT_LIST_TYPE
        )

    slice_counts = (
        map_batches(texts.select("text"), extract_distinct_words, "word string")
        .groupBy("word")
        .count()
    )
    recurring_words = materialize(
        slice_counts.filter("count > 1").select(
            "word", floor(8 * log2("count")).alias("grade")
        )
    )
    # Each entry needs the word's bytes, at most one four-byte id per byte, and two offsets.
    # There are fewer than 512 frequency buckets ("grade"), so they are safe to collect.
    bucket_sizes = (
        recurring_words.groupBy("grade")
        .agg(F.sum(5 * octet_length("word").cast("bigint") + 8))
        .collect()
    )
    selected_buckets, total_bytes = [], 0
    for bucket, size in sorted(bucket_sizes, reverse=True):
        total_bytes += size
        if total_bytes <= max_bytes:
            selected_buckets.append(bucket)
    frequent_words = recurring_words.filter(col("grade").isin(selected_buckets))
    return frequent_words.select(
        "word", map_texts("word", segment, "array<int>", NEW_CHUNK_BYTES).alias("ids")
    )
