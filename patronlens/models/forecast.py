"""Forecast segment sizes with a Markov chain fitted to transitions between month ends."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import lead

from patronlens.operators.frames import create_small_df
from patronlens.plans.inputs import read_snapshots
from patronlens.settings import (
    DEFAULT_SETTINGS,
    TenantSettings,
    month_ends,
    resolve_reporting_date,
)
from patronlens.sources import Catalog, Source


def segment_forecast(
    spark: SparkSession,
    source: Source,
    *,
    settings: TenantSettings = DEFAULT_SETTINGS,
    as_of: date | None = None,
    months: int = 12,
    months_ahead: int = 12,
) -> DataFrame:
    """Forecast the monthly size of each named segment from the transition rates observed over the
    last ``months`` month ends. Assumes no customers join or leave.

    Transitions are aggregated in Spark; only one count per segment pair is collected to the driver.
    """
    as_of = resolve_reporting_date(as_of)
    snapshots = read_snapshots(
        Catalog(spark, source), month_ends(as_of, months), settings
    )
    next_segment = lead("name_of_segment").over(
        Window.partitionBy("profile_id").orderBy("as_of")
    )
    pair_counts = (
        snapshots.withColumn("following", next_segment)
        .groupBy("name_of_segment", "following")
        .count()
        .collect()
    )

    segment_index = {
        name: index
        for index, name in enumerate(
            sorted({row.name_of_segment for row in pair_counts})
        )
    }
    sizes, transition_counts = np.zeros(len(segment_index)), np.zeros(
        (len(segment_index), len(segment_index))
    )
    for name, next_name, customer_count in pair_counts:
        if next_name is None:
            sizes[segment_index[name]] = customer_count
        else:
            transition_counts[segment_index[name], segment_index[next_name]] = (
                customer_count
            )
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)

    rows = []
    for month in range(months_ahead + 1):
        rows += [
            (month, name, float(size))
            for name, size in zip(segment_index, sizes, strict=True)
        ]
        sizes = sizes @ transition_matrix
    return create_small_df(
        spark,
        rows,
        "months_ahead int, name_of_segment string, expected_customers double",
    )
