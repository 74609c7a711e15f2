"""Near-duplicate detection with SimHash (Charikar 2002), using Golay-code keys to generate candidates.

Each text gets a 64-bit fingerprint. Connected components are computed over distinct fingerprints only
(see ``hamming``), so exact duplicates add no cost to that step. The components are then joined back
to the documents.
"""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct
from xxhash import xxh64_digest

from patronlens.errors import SettingsError
from patronlens.llm.golay import MAX_HAMMING_DISTANCE
from patronlens.llm.hamming import group_fingerprints
from patronlens.llm.rows import select_rows_by_key, row_hash
from patronlens.llm.texts import map_texts
from patronlens.operators.joins import lookup_join
from patronlens.scratch import materialize

SHINGLE_WORDS = 4
HASH_SEED = 42
SHINGLE_BATCH_SIZE = 50_000


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash fingerprint of a text as a signed 64-bit integer.

    The text is split on ASCII whitespace, with A to Z lower-cased. Each shingle of ``shingle_words``
    consecutive words (or all words, if there are fewer) is joined with spaces and hashed with XXH64. A bit
    is set if it is set in more than half of the hashes. Null text or text without words yields 0.
    """
    if shingle_words < 1:
        raise SettingsError("shingle_words", "must be at least 1")
    return map_texts(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its component).

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``, then grouped
    into connected components. Texts without words are linked like any others. ``component_id`` is null
    only if every id in the component is null. Duplicate rows are preserved, other columns are ignored,
    and empty input returns no rows.
    """
    fingerprint = simhash(text_column, shingle_words).alias("fingerprint")
    fingerprints = materialize(
        documents.select(col(id_column).alias("doc_id"), fingerprint)
    )
    memberships = materialize(_with_groups(fingerprints, col("doc_id"), max_distance))
    components = memberships.groupBy("root").agg(
        F.min("first").alias("component_id"), F.sum("size").alias("size")
    )
    non_singletons = materialize(components.filter("size > 1"))
    labels = lookup_join(memberships, non_singletons.drop("size"), ["root"]).select(
        "fingerprint", "size", "component_id"
    )
    labelled = lookup_join(
        fingerprints, materialize(labels), ["fingerprint"], "left", key_size="size"
    )
    return labelled.select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``near_duplicates`` component.

    The row with the smallest id is kept, with nulls sorted last and ties broken by row hash.
    """
    doc_id = col(id_column)
    sort_key = struct(
        doc_id.isNull().alias("lacks_id"),
        doc_id.alias("doc_id"),
        row_hash(documents).alias("row_hash"),
    )
    fingerprints = materialize(
        documents.select(
            sort_key.alias("row"),
            simhash(text_column, shingle_words).alias("fingerprint"),
        )
    )
    representatives = (
        _with_groups(fingerprints, col("row"), max_distance)
        .groupBy("root")
        .agg(F.min("first").alias("first"))
    )
    return select_rows_by_key(
        documents,
        fingerprints.select("row.*"),
        representatives.select("first.*"),
        id_column,
    )


def _with_groups(
    fingerprints: DataFrame, sort_key: Column, max_distance: int
) -> DataFrame:
    """Assign each distinct ``fingerprint`` to a connected component.

    The result includes its row count (``size``), minimum sort key (``first``) and component ``root``.
    """
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            count("*").alias("size"), F.min(sort_key).alias("first")
        )
    )
    return group_fingerprints(distinct_fingerprints, max_distance)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    return pa.array(
        [
            _compute_fingerprint(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ],
        pa.int64(),
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    n_shingles = len(words) - shingle_size + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, n_shingles, SHINGLE_BATCH_SIZE):
        shifted_words = [
            words[start : start + SHINGLE_BATCH_SIZE]
            for start in range(offset, offset + shingle_size)
        ]
        hashes = b"".join(
            map(
                xxh64_digest,
                map(b" ".join, zip(*shifted_words, strict=False)),
                repeat(HASH_SEED),
            )
        )
        bit_counts += (
            np.unpackbits(np.frombuffer(hashes, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )
