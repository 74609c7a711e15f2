"""Cache tokenization results so that each distinct word is processed once.

Tokenizers spend most of their time on repeated words. Texts are therefore split into chunks at
boundaries that no token can span, each distinct chunk is computed once, and the results are
concatenated in their original order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from patronlens.llm.texts import iter_text_slices

INT_LIST_TYPE = pa.list_(pa.int32())
MAX_CACHE_BYTES = 48 << 20
# Cache misses are converted to Python objects, so compute them in small batches to limit memory use.
NEW_CHUNK_BYTES = 16 << 10


def split_into_chunks(
    data: np.ndarray, offsets: np.ndarray, is_chunk_start: np.ndarray
) -> pa.LargeListArray:
    """Split texts, given as UTF-8 bytes and offsets, into chunks. A chunk starts at each flagged byte and each text start."""
    is_boundary = np.append(is_chunk_start, True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pa.LargeListArray.from_arrays(np.searchsorted(boundaries, offsets), chunks)


class ChunkCache:
    """A size-bounded cache that maps each distinct chunk to a list of integers.

    When the cache exceeds ``max_bytes`` it evicts its newer half, since frequent words tend to appear early.
    """

    def __init__(
        self,
        compute: Callable[[list[str]], Sequence[Sequence[int]]],
        max_bytes: int = MAX_CACHE_BYTES,
    ):
        self._compute = compute
        self._most_bytes = max_bytes
        self._chunks = pa.array([], pa.large_string())
        self._values = pa.array([], INT_LIST_TYPE)

    def add(self, chunks: pa.Array, *values: pa.Array) -> None:
        """Insert chunks that are not cached yet. Their values may be split across several arrays."""
        self._chunks = pa.concat_arrays([self._chunks, chunks.cast(pa.large_string())])
        self._values = pa.concat_arrays(
            [self._values, *[batch.cast(INT_LIST_TYPE) for batch in values]]
        )

    def join(self, chunked_texts: pa.LargeListArray) -> pa.ListArray:
        """Return the concatenated values of each text's chunks, computing any cache misses."""
        while self._chunks.nbytes + self._values.nbytes > self._most_bytes and len(
            self._chunks
        ):
            n_retained = len(self._chunks) // 2
            self._chunks, self._values = (
                self._chunks[:n_retained],
                self._values[:n_retained],
            )
        encoded = chunked_texts.values.dictionary_encode()
        cache_indices = self._rows_of(encoded.dictionary)[encoded.indices.to_numpy()]
        chunk_values = self._values.take(cache_indices)
        return pa.ListArray.from_arrays(
            chunk_values.offsets.take(chunked_texts.offsets), chunk_values.values
        )

    def _rows_of(self, distinct_chunks: pa.Array) -> np.ndarray:
        input_indices = (
            pc.index_in(self._chunks, value_set=distinct_chunks)
            .fill_null(-1)
            .to_numpy()
        )
        hit_indices = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_chunks), -1)
        cache_indices[input_indices[hit_indices]] = hit_indices
        is_miss = cache_indices < 0
        new_chunks = distinct_chunks.filter(is_miss)
        cache_indices[is_miss] = len(self._chunks) + np.arange(len(new_chunks))
        self.add(
            new_chunks,
            *[
                pa.array(self._compute(batch.to_pylist()), INT_LIST_TYPE)
                for batch in iter_text_slices(new_chunks, NEW_CHUNK_BYTES)
            ],
        )
        return cache_indices
