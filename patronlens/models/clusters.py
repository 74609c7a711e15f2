"""Cluster customers with k-means.

MLlib samples its initial centres per partition, so its clusters depend on how the data is
partitioned, and every restart costs dozens of passes. This module first aggregates customers
into a fixed grid, where multiple initialisations are cheap. Lloyd's algorithm then runs over all
customers, starting from the best grid solution, and usually converges in two passes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, expr, lit, struct

from patronlens.operators.joins import join_group_summary
from patronlens.operators.segments import TIERED_METRICS, with_cutoffs, with_tiers
from patronlens.plans.inputs import read_customers
from patronlens.settings import DEFAULT_SETTINGS, TenantSettings
from patronlens.sources import Catalog, Source

FEATURE_COLUMNS = tuple(f"z_{metric}" for metric in TIERED_METRICS)
GRID_STEPS = 24
NUM_INITIALISATIONS = 12
CONVERGENCE_THRESHOLD = 0.01
# Round means to this many decimals to mask differences caused by floating-point summation order.
DECIMALS = 9


def rfm_clusters(
    spark: SparkSession,
    source: Source,
    *,
    settings: TenantSettings = DEFAULT_SETTINGS,
    clusters: int = 5,
) -> DataFrame:
    """Cluster customers on log-transformed recency, frequency and revenue, and return each
    customer's cluster ID alongside their rule-based macro segment."""
    features_df = with_scaled_features(
        with_tiers(with_cutoffs(read_customers(Catalog(spark, source), settings)))
    )
    nearest = _nearest_centre(fit_centres(features_df, clusters))
    return features_df.select(
        "profile_id", "macro_segment", nearest["cluster"].alias("cluster_id")
    )


def with_scaled_features(customers: DataFrame) -> DataFrame:
    """Add the z-score of each log-transformed metric (``FEATURE_COLUMNS``) and the grid coordinates (``cell``)."""
    log_exprs = {}
    stat_exprs = []
    z_scores = {}
    bin_indices = []
    for feature, metric in zip(FEATURE_COLUMNS, TIERED_METRICS, strict=True):
        log_exprs[feature] = expr(f"log1p(greatest({metric}, 0))")
        stat_exprs += [
            f"round(avg({feature}), {DECIMALS}) AS {feature}_mean",
            f"round(stddev_pop({feature}), {DECIMALS}) AS {feature}_spread",
            f"min({feature}) AS {feature}_least",
            f"max({feature}) - min({feature}) AS {feature}_width",
        ]
        z_scores[feature] = expr(
            f"coalesce(try_divide({feature} - {feature}_mean, {feature}_spread), 0)"
        )
        bin_indices.append(
            expr(
                f"floor({GRID_STEPS} * try_divide({feature} - {feature}_least, {feature}_width))"
            )
        )
    log_df = customers.withColumns(log_exprs)
    with_stats_df = join_group_summary(log_df, log_df.selectExpr(*stat_exprs))
    return with_stats_df.withColumns(z_scores | {"cell": array(*bin_indices)})


def fit_centres(features_df: DataFrame, num_clusters: int) -> np.ndarray:
    """Fit k-means centres, iterating until the fraction of reassigned points is at most ``CONVERGENCE_THRESHOLD``.

    Returns fewer than ``num_clusters`` centres only if there are fewer distinct points.
    """
    means = array(
        *[F.round(avg(feature), DECIMALS) for feature in FEATURE_COLUMNS]
    ).alias("mean")
    cells = sorted(
        features_df.groupBy("cell")
        .agg(means, count("*").alias("size"))
        .drop("cell")
        .collect()
    )
    if not cells:
        return np.zeros((1, len(FEATURE_COLUMNS)))
    centres = _initialise_centres(
        np.array([cell.mean for cell in cells]),
        np.array([cell.size for cell in cells]),
        num_clusters,
    )

    prev_centres = None
    # The loop terminates because every iteration that reassigns points lowers the sum of squared distances.
    while True:
        prev_cluster = (
            lit(-1)
            if prev_centres is None
            else _nearest_centre(prev_centres)["cluster"]
        )
        assignments = features_df.select(
            *FEATURE_COLUMNS,
            _nearest_centre(centres).alias("nearest"),
            prev_cluster.alias("was_in"),
        )
        cluster_stats = assignments.groupBy("nearest.cluster").agg(
            means,
            count("*").alias("size"),
            count_if(col("was_in") != col("nearest.cluster")).alias("moved"),
            F.max(
                struct("nearest.distance", array(*FEATURE_COLUMNS).alias("point"))
            ).alias("farthest"),
        )
        cluster_stats = sorted(cluster_stats.collect())
        if sum(row.moved for row in cluster_stats) <= CONVERGENCE_THRESHOLD * sum(
            row.size for row in cluster_stats
        ):
            return prev_centres
        prev_centres = centres
        centres = np.array([row.mean for row in cluster_stats])
        farthest = max(row.farthest for row in cluster_stats)
        if len(cluster_stats) < num_clusters and farthest.distance > 10.0 ** (
            -2 * DECIMALS
        ):
            prev_centres = None
            centres = np.vstack([centres, farthest.point])


def _nearest_centre(centres: np.ndarray) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centre and its index, ``cluster``."""
    candidates = []
    for cluster_id, centre in enumerate(centres.tolist()):
        diffs = [
            f"({feature} - {value!r}D)"
            for feature, value in zip(FEATURE_COLUMNS, centre, strict=True)
        ]
        distance = " + ".join(f"{diff} * {diff}" for diff in diffs)
        candidates.append(
            f"named_struct('distance', {distance}, 'cluster', {cluster_id})"
        )
    return expr(f"array_min(array({', '.join(candidates)}))")


def _initialise_centres(
    cells: np.ndarray, sizes: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Return the best centres from several weighted k-means++ runs (Arthur and Vassilvitskii, 2007) on the grid."""
    rng = np.random.default_rng(0)

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((cells[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centres = np.empty((0, len(FEATURE_COLUMNS)))
        sampling_weights = sizes.astype(float)
        while len(centres) < num_clusters and sampling_weights.any():
            centres = np.vstack(
                [
                    centres,
                    cells[
                        rng.choice(
                            len(cells), p=sampling_weights / sampling_weights.sum()
                        )
                    ],
                ]
            )
            sampling_weights = sizes * squared_distances(centres).min(axis=1)
        cost = np.inf
        while (new_cost := sizes @ squared_distances(centres).min(axis=1)) < cost:
            cell_weights = (
                np.eye(len(centres))[squared_distances(centres).argmin(axis=1)].T
                * sizes
            )
            cell_weights = cell_weights[cell_weights.any(axis=1)]
            cost = new_cost
            centres = cell_weights @ cells / cell_weights.sum(axis=1, keepdims=True)
        return centres

    return min(
        (run_kmeans() for _ in range(NUM_INITIALISATIONS)),
        key=lambda centres: sizes @ squared_distances(centres).min(axis=1),
    )
