"""Distributed connected components, for graphs that need not fit on a single machine.

Alternates the large-star and small-star steps of Kiveris et al. (2014) until every component is a star around its
smallest node. The small-star step is extended to all edges within a task, which reduces the number of iterations.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from patronlens.llm.texts import Batches, map_batches
from patronlens.operators.joins import lookup_join
from patronlens.scratch import materialize

EDGES_PER_TASK = 1_000_000
EDGE_SCHEMA = "node bigint, root bigint"

# A batch of edges, as parallel arrays of source and destination nodes.
Edges = tuple[np.ndarray, np.ndarray]


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component. ``edges`` has two integer columns.

    Every iteration is materialized to shared storage, so losing an executor only reruns its tasks from that iteration.
    """
    endpoint_columns = edges.columns
    edges = materialize(
        edges.select(
            greatest(*endpoint_columns).alias("node"),
            least(*endpoint_columns).alias("root"),
        )
    )
    while True:
        partitioned_edges = edges.repartition(
            1 + edges.count() // links_per_task, "node"
        ).sortWithinPartitions("node")
        edges = materialize(
            map_batches(
                partitioned_edges,
                partial(_contract_partition, most_links=2 * links_per_task),
                EDGE_SCHEMA,
            )
        )
        if _is_star_forest(edges):
            return edges
        min_roots = materialize(
            edges.groupBy(col("node").alias("root")).agg(
                F.min("root").alias("next_root")
            )
        )
        joined_df = lookup_join(edges, min_roots, ["root"], "left")
        edges = materialize(
            joined_df.select("node", coalesce("next_root", "root").alias("root"))
        )


def contract_to_stars(
    edges: Iterable[Edges], most_links: int = EDGES_PER_TASK
) -> Batches:
    """Yield ``EDGE_SCHEMA`` batches with the same connectivity as ``edges``. About ``most_links`` edges are
    buffered at a time and replaced by one edge from each node to the smallest node it reaches in that buffer.
    """
    for src, dst in _batch_edges(edges, most_links):
        nodes, endpoint_indices = np.unique(
            np.concatenate([src, dst]), return_inverse=True
        )
        roots = nodes[
            merge_roots(np.arange(len(nodes)), *endpoint_indices.reshape(2, -1))
        ]
        yield pa.RecordBatch.from_pydict(
            {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
        )


def merge_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Apply new edges with vectorized union-find and return each node's smallest reachable node."""
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
    return roots


def _contract_partition(batches: Batches, most_links: int) -> Batches:
    edges = (
        tuple(column.to_numpy().astype(np.int64) for column in batch.columns)
        for batch in batches
    )
    return contract_to_stars(edges, most_links)


def _batch_edges(edges: Iterable[Edges], most_links: int) -> Iterator[Edges]:
    buffer, n_edges = [], 0
    for endpoints in edges:
        buffer.append(endpoints)
        n_edges += len(endpoints[0])
        if n_edges >= most_links:
            yield np.hstack(buffer)
            buffer, n_edges = [], 0
    if n_edges:
        yield np.hstack(buffer)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a root of its own."""
    roles = edges.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (id, has_root, is_root)"
    )
    conflicts = (
        roles.groupBy("id")
        .agg((F.sum("has_root") + F.max("is_root")).alias("roles"))
        .filter("roles > 1")
    )
    return conflicts.count() == 0
