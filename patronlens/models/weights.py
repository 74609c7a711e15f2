"""Fit event weights to predict subsequent purchases."""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, bool_or, col, expr, stddev_pop

from patronlens.event_kinds import EVENT_KINDS
from patronlens.functions.columns import alias_columns
from patronlens.functions.times import start_of_next_day
from patronlens.operators.engagement import event_points
from patronlens.operators.frames import create_small_df
from patronlens.operators.history import compute_snapshot_tallies
from patronlens.plans.inputs import read_community, read_orders
from patronlens.scratch import materialize
from patronlens.settings import month_ends, resolve_reporting_date
from patronlens.sources import Catalog, Source

INTERCEPT = "(intercept)"
RIDGE_PENALTY = 0.01


def learned_event_weights(
    spark: SparkSession, source: Source, *, as_of: date | None = None
) -> DataFrame:
    """Fit event weights that predict who purchased in the last full month from engagement at the
    start of that month, as a check on the manually configured weights.

    Each feature is a member's unweighted score contribution for one event kind.
    """
    as_of = resolve_reporting_date(as_of)
    catalog = Catalog(spark, source)
    feature_date, label_end = month_ends(as_of, 2)
    event_counts = compute_snapshot_tallies(
        read_community(catalog), [feature_date]
    ).withColumn("points", event_points())
    features = {
        f"kind_{index}": expr(f"sum(if(kind = {index}, points, 0)) / 100")
        for index in range(len(EVENT_KINDS))
    }
    features_df = event_counts.groupBy("profile_id").agg(*alias_columns(features))
    in_month = (col("processed_at") >= start_of_next_day(feature_date)) & (
        col("processed_at") < start_of_next_day(label_end)
    )
    labels_df = (
        read_orders(catalog)
        .groupBy("profile_id")
        .agg(bool_or(in_month).cast("double").alias("label"))
    )
    train_df = materialize(
        features_df.join(labels_df, "profile_id", "left")
        .fillna(0, ["label"])
        .drop("profile_id")
    )

    names = {
        feature: kind.name for feature, kind in zip(features, EVENT_KINDS, strict=True)
    } | {INTERCEPT: INTERCEPT}
    rows = [
        (names[feature], weight)
        for feature, weight in fit_ridge(train_df, RIDGE_PENALTY).items()
    ]
    return create_small_df(spark, rows, "event_name string, learned_weight double")


def fit_ridge(train_df: DataFrame, penalty: float) -> dict[str, float]:
    """Minimise the mean squared error on ``label`` plus ``penalty`` times the squared weights.

    All other columns are features; all-zero features are omitted from the result. Empty input
    returns an empty dict, without an intercept.
    """
    feature_columns = train_df.drop("label").columns
    ranges = [array(F.min(name), F.max(name)).alias(name) for name in feature_columns]
    summary = train_df.agg(
        avg("label").alias("mean"), stddev_pop("label").alias("spread"), *ranges
    ).first()
    if summary.mean is None:
        return {}
    weights = {name: 0.0 for name in feature_columns if any(summary[name])} | {
        INTERCEPT: summary.mean
    }
    nonconstant_columns = [
        name for name in feature_columns if summary[name][0] < summary[name][1]
    ]
    if not nonconstant_columns or not summary.spread:
        return weights
    # MLlib divides its penalty by the label's standard deviation.
    ridge = LinearRegression(
        solver="normal", standardization=False, regParam=penalty * summary.spread
    )
    model = ridge.fit(
        train_df.select(
            "label", array_to_vector(array(*nonconstant_columns)).alias("features")
        )
    )
    coefficients = dict(
        zip(nonconstant_columns, model.coefficients.toArray().tolist(), strict=True)
    )
    return weights | coefficients | {INTERCEPT: model.intercept}
