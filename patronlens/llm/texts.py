"""Helpers for applying vectorised functions to text columns in slices of bounded size."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

WHITESPACE = r"[\x20\x09-\x0D]"
# Approximate input size per call, since vectorised code needs several times its input in working memory.
SLICE_BYTES = 4 << 20

Batches = Iterator[pa.RecordBatch]


def text_or_empty(text: Column | str) -> Column:
    """Sanitise text for all operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to Arrow arrays of complete, non-null texts. It must return one value per text."""

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_text_slices(batch, slice_bytes))

    return map_arrays(text_or_empty(text), map_slices, result_type)


def map_arrays(
    column: Column,
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    result_type: str,
) -> Column:
    """Apply ``func`` to a column as an iterator Arrow UDF, called once per partition."""
    _ship_package_to_workers(SparkSession.active())
    return arrow_udf(func, result_type)(column)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Call ``func`` once per partition on its record batches; it may return any number of rows."""
    _ship_package_to_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of complete texts, each smaller than ``slice_bytes`` excluding its last text."""
    sizes = pc.binary_length(texts).to_numpy()
    slice_ids = sizes_to_offsets(sizes)[:-1] // slice_bytes
    slice_starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    for start, end in pairwise([*slice_starts, len(texts)]):
        yield texts[start:end]


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and an array of text start offsets ending with the total length."""
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(texts)], texts.cast(pa.binary())), b""
    )
    return np.frombuffer(joined[0].as_buffer(), np.uint8), offsets


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of contiguous segments to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def build_byte_mask(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for each byte in ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


def _ship_package_to_workers(spark: SparkSession) -> None:
    """Add the package's parent directory to the workers' ``PYTHONPATH``.

    Workers do not inherit ``sys.path``, so this is needed when running from a source checkout.
    """
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    source_root = str(Path(__file__).resolve().parents[2])
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys([*paths, source_root]))
