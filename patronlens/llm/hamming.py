"""Cluster 64-bit fingerprints into connected components by Hamming distance.

Candidate matches share a key (see ``golay``). Fingerprints are bucketed by that key, and exact distances
are verified within each bucket. Only enough edges to preserve connectivity are emitted, and fingerprints
already known to be connected need no comparison. A cluster of near duplicates is therefore never
enumerated or compared pairwise.

Only key prefixes are shuffled. Each task builds the buckets for the prefixes it receives.

Skewed prefixes are salted so that no task holds all of their rows. Each part is first clustered on its own,
which merges most rows into one main component. Only the fingerprints outside that component are then
compared with all others, in tiles. No connectivity is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, expr, greatest, shiftleft, struct

from patronlens.errors import SettingsError
from patronlens.llm.components import (
    EDGE_SCHEMA,
    Edges,
    connected_components,
    merge_roots,
    contract_to_stars,
)
from patronlens.llm.golay import (
    MAX_HAMMING_DISTANCE,
    STEM_BITS,
    explode_fuzzy_keys,
    explode_key_prefixes,
    get_key_prefix,
    expand_prefixes_to_keys,
)
from patronlens.llm.texts import Batches, map_batches
from patronlens.operators.frames import get_parallelism
from patronlens.operators.joins import lookup_join
from patronlens.scratch import materialize

PART_SIZE = 4000
# Row budget across all buckets in one part of a prefix, measured in full buckets.
BUCKETS_PER_PART = 32
# Expected number of sampled rows per full part when estimating bucket sizes.
SAMPLES_PER_PART = 16
# Each row is first compared with this many following rows to find its bucket's main component.
NEIGHBOURS = 8


def group_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    part_size: int = PART_SIZE,
) -> DataFrame:
    """Add the ``root`` of each distinct ``fingerprint``: the smallest fingerprint reachable in steps of
    at most ``max_distance`` bits. The input is read several times, so pass a materialized DataFrame.
    """
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise SettingsError("max_distance", f"must be from 0 to {MAX_HAMMING_DISTANCE}")
    prefixes_df = _build_prefixes(fingerprints_df.select("fingerprint"))
    skewed_prefixes_df = materialize(_find_skewed_buckets(fingerprints_df, part_size))
    if skewed_prefixes_df.isEmpty():
        return _with_roots(
            fingerprints_df,
            connected_components(_build_verified_edges(prefixes_df, max_distance)),
        )

    salt = expr("coalesce(pmod(hash(fingerprint), parts), 0)")
    roots_df = connected_components(
        _build_verified_edges(
            _salt_prefixes(
                lookup_join(prefixes_df, skewed_prefixes_df, ["stem"], "left"), salt
            ),
            max_distance,
        )
    )
    skewed_rows_df = lookup_join(
        _build_prefixes(_with_roots(fingerprints_df.select("fingerprint"), roots_df)),
        skewed_prefixes_df,
        ["stem"],
        "left_semi",
    )
    cross_part_edges_df = _build_verified_edges(
        _tile_skewed_buckets(materialize(skewed_rows_df), part_size), max_distance
    )
    return _with_roots(
        fingerprints_df, connected_components(roots_df.unionByName(cross_part_edges_df))
    )


def _build_prefixes(fingerprints_df: DataFrame) -> DataFrame:
    # Each fingerprint explodes into many prefixes, so spread even a small input across all tasks.
    return explode_key_prefixes(
        fingerprints_df.repartition(
            get_parallelism(fingerprints_df.sparkSession), "fingerprint"
        ),
        "fingerprint",
    )


def _build_partitioned_keys(prefixes_df: DataFrame) -> DataFrame:
    """Expand prefixes to keys, with equal keys co-located in one partition."""
    # Set the partition count explicitly, or Spark would coalesce by the prefixes' size, a fraction of the keys' size.
    return expand_prefixes_to_keys(
        prefixes_df.repartition(get_parallelism(prefixes_df.sparkSession), "stem"),
        "fingerprint",
    )


def _with_roots(fingerprints_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    joined_df = fingerprints_df.join(
        roots_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined_df.withColumn("root", coalesce("root", "fingerprint"))


def _find_skewed_buckets(fingerprints_df: DataFrame, part_size: int) -> DataFrame:
    """Estimate which prefixes must be split into several ``parts``. This affects load balancing, never results."""
    fraction = min(1.0, SAMPLES_PER_PART / part_size)
    bucket_counts_df = (
        explode_fuzzy_keys(fingerprints_df.sample(fraction, seed=0), "fingerprint")
        .groupBy("key")
        .count()
    )
    sampled_size = greatest(F.max("count"), F.sum("count") / BUCKETS_PER_PART)
    n_parts = ceil(sampled_size / (fraction * part_size)).alias("parts")
    return (
        bucket_counts_df.groupBy(get_key_prefix("key").alias("stem"))
        .agg(n_parts)
        .filter("parts > 2")
    )


def _tile_skewed_buckets(crowded: DataFrame, part_size: int) -> DataFrame:
    """Split a prefix's main component and its other rows into parts, and pair each non-main part with all others."""
    components_by_prefix = crowded.groupBy("stem", "root").count().groupBy("stem")
    sizes_df = components_by_prefix.agg(
        F.max(struct("count", "root")).alias("main"), F.sum("count").alias("size")
    )
    multi_component_df = sizes_df.filter("size > main.count").selectExpr(
        "stem",
        "size",
        "main.root AS main_root",
        f"ceil((size - main.count) / {part_size}) AS outside_parts",
        f"ceil(main.count / {part_size}) AS main_parts",
    )
    assigned_df = lookup_join(
        crowded, materialize(multi_component_df), ["stem"], key_size="size"
    ).selectExpr(
        "*",
        "root = main_root AS is_main",
        "if(is_main, outside_parts + pmod(hash(fingerprint), main_parts), pmod(hash(fingerprint), outside_parts)) own",
    )
    paired_df = assigned_df.selectExpr(
        "*",
        "explode(sequence(0, outside_parts + if(is_main, 0, main_parts) - 1)) AS other",
    )
    return _salt_prefixes(
        paired_df.filter("other <> own"),
        expr("greatest(own, other) * outside_parts + least(own, other)"),
    )


def _salt_prefixes(prefixes_df: DataFrame, number: Column) -> DataFrame:
    """Salt each prefix with ``number``. A collision between salted prefixes only causes redundant comparisons."""
    return prefixes_df.select(
        shiftleft(number, STEM_BITS).bitwiseOR(col("stem")).alias("stem"), "fingerprint"
    )


def _build_verified_edges(prefixes_df: DataFrame, max_distance: int) -> DataFrame:
    """Build edges with the same connectivity as all same-bucket pairs within ``max_distance``."""

    def verify_candidates(batches: Batches) -> Batches:
        return contract_to_stars(
            _find_near_duplicate_edges(*buckets, max_distance)
            for buckets in _iter_complete_buckets(batches)
        )

    return map_batches(
        _build_partitioned_keys(prefixes_df).sortWithinPartitions("key"),
        verify_candidates,
        EDGE_SCHEMA,
    ).distinct()


def _iter_complete_buckets(batches: Batches) -> Iterator[np.ndarray]:
    """Yield key-sorted rows as arrays of keys and fingerprints, split only at bucket boundaries."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["key"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        last_bucket_start = np.searchsorted(buffer[0], buffer[0, -1])
        yield buffer[:, :last_bucket_start]
        buffer = buffer[:, last_bucket_start:]
    yield buffer


def _find_near_duplicate_edges(
    keys: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Edges:
    """Find edges within each bucket in two passes.

    First compare neighbouring rows. Then sort each bucket's largest component last, and compare each row
    outside it with all following rows.
    """
    shares_bucket = (np.diff(keys, prepend=~keys[:1]) == 0) | (
        np.diff(keys, append=~keys[-1:]) == 0
    )
    keys = keys[shares_bucket]
    fingerprints = fingerprints[shares_bucket]
    fingerprints = fingerprints[np.lexsort((fingerprints, keys))]
    indices = np.arange(len(keys))
    bucket_ends = np.searchsorted(keys, keys, side="right")
    roots = _compare_and_merge(
        fingerprints,
        indices.copy(),
        np.minimum(bucket_ends, indices + 1 + NEIGHBOURS),
        max_distance,
    )

    order = np.lexsort((roots, np.bincount(roots)[roots], keys))
    fingerprints = fingerprints[order]
    roots = np.argsort(order)[roots[order]]
    roots = _compare_and_merge(
        fingerprints,
        roots,
        np.where(roots == roots[bucket_ends - 1], 0, bucket_ends),
        max_distance,
    )
    return fingerprints[roots != indices], fingerprints[roots[roots != indices]]


def _compare_and_merge(
    fingerprints: np.ndarray, roots: np.ndarray, ends: np.ndarray, max_distance: int
) -> np.ndarray:
    """Compare each row with the following rows up to its end index (exclusive), and return the merged ``roots``."""
    bits = fingerprints.view(np.uint64)
    indices = np.arange(len(roots))
    offset = 1
    while len(indices := indices[indices + offset < ends[indices]]):
        matches = indices[
            np.bitwise_count(bits[indices] ^ bits[indices + offset]) <= max_distance
        ]
        roots = merge_roots(roots, matches, matches + offset)
        offset += 1
    return roots
