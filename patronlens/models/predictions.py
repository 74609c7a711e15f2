"""Model-based alternatives to the fixed churn penalty and the lifetime value formula.

Each model trains on one month end and predicts for a later one, by which time the training labels
were fully observed. Results include both predicted and actual outcomes for backtesting.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, exp, expr, lit, log

from patronlens.models.features import (
    ACTION_LOOKBACK_DAYS,
    ORDER_LOOKBACK_DAYS,
    build_order_features,
    with_action_features,
)
from patronlens.plans.inputs import read_actions, read_orders
from patronlens.scratch import materialize
from patronlens.settings import month_ends, resolve_reporting_date
from patronlens.sources import Catalog, Source

LAPSE_DAYS = 30
SPENDING_DAYS = 90
# The ridge penalty is this value divided by the number of training examples, so it shrinks as the data grows.
PRIOR_CASES = 5
# Recent order count at which a customer's own history and the regression get equal weight.
HALF_CREDIBILITY_ORDERS = 50
# Keep probabilities this far from 0 and 1 so they do not round to either in double precision.
MIN_PROBABILITY = 2.0**-52

# Soft-cap count features to avoid extrapolating from outliers such as point-of-sale accounts.
_SOFT_CAPPED_LOG = "log1p({scale} * tanh(({value}) / {scale}))".format
ORDER_FEATURES = (
    "log1p(days_silent)",
    "tanh(days_silent / 365)",
    "log1p(days_known)",
    _SOFT_CAPPED_LOG(value="orders - 1", scale=100),
    "double(orders = 1)",
    _SOFT_CAPPED_LOG(value="days_silent * orders / (days_known + 1)", scale=20),
    *[
        _SOFT_CAPPED_LOG(value=f"orders_{days}", scale=30)
        for days in ORDER_LOOKBACK_DAYS
    ],
)
ACTION_FEATURES = tuple(
    _SOFT_CAPPED_LOG(value=f"actions_{days}", scale=500)
    for days in ACTION_LOOKBACK_DAYS
)


def churn_model(
    spark: SparkSession, source: Source, *, as_of: date | None = None
) -> DataFrame:
    """Predict each customer's probability of not ordering in the 30 days after the second-to-last month end."""
    as_of = resolve_reporting_date(as_of)
    catalog = Catalog(spark, source)
    dates = train_date, predict_date = _get_train_predict_dates(as_of, 1, LAPSE_DAYS)
    customers = build_order_features(read_orders(catalog), dates, LAPSE_DAYS)
    customers = with_action_features(customers, read_actions(catalog), dates)
    examples = _build_examples(
        customers,
        ORDER_FEATURES + ACTION_FEATURES,
        "double(later_orders = 0) AS label",
        "0D AS offset",
    )
    log_odds = _fit_glm(examples.filter(col("as_of") == train_date), "binomial")
    probability = MIN_PROBABILITY + (1 - 2 * MIN_PROBABILITY) / (1 + exp(-log_odds))
    return examples.filter(col("as_of") == predict_date).select(
        "profile_id",
        col("label").cast("boolean").alias("lapsed"),
        probability.alias("lapse_probability"),
    )


def future_revenue_model(
    spark: SparkSession, source: Source, *, as_of: date | None = None
) -> DataFrame:
    """Predict each customer's revenue in the 90 days after the month end three months back.

    A Poisson regression estimates a multiplier on each customer's baseline spend rate. The estimate is
    blended with their own last 90 days of revenue, whose credibility weight grows with recent order
    count, so a point-of-sale account is not predicted from the behaviour of typical customers.
    """
    as_of = resolve_reporting_date(as_of)
    dates = train_date, predict_date = _get_train_predict_dates(as_of, 3, SPENDING_DAYS)
    customers = build_order_features(
        read_orders(Catalog(spark, source)), dates, SPENDING_DAYS
    ).selectExpr(
        "*",
        f"greatest(revenue_{SPENDING_DAYS}, 0) AS recent",
        f"(recent + greatest(revenue, 1) * {SPENDING_DAYS} / (days_known + {SPENDING_DAYS})) / 2 AS pace",
        f"orders_{SPENDING_DAYS} / (orders_{SPENDING_DAYS} + {HALF_CREDIBILITY_ORDERS}) AS trust",
        "greatest(later_revenue, 0) AS label",
    )
    examples = _build_examples(
        customers,
        ORDER_FEATURES,
        "later_revenue",
        "recent",
        "pace",
        "trust",
        "label",
        "ln(pace) AS offset",
    )
    multiplier = exp(_fit_glm(examples.filter(col("as_of") == train_date), "poisson"))
    predicted = expr("trust * recent") + expr("(1 - trust) * pace") * multiplier
    return examples.filter(col("as_of") == predict_date).select(
        "profile_id",
        col("later_revenue").alias("actual_revenue"),
        predicted.alias("predicted_revenue"),
    )


def _get_train_predict_dates(
    as_of: date, months_back: int, horizon_days: int
) -> tuple[date, date]:
    """Return the training and prediction month ends. Training uses the latest with complete labels at prediction time."""
    predict_date = month_ends(as_of, months_back + 1)[0]
    return month_ends(predict_date - timedelta(days=horizon_days), 1)[0], predict_date


def _build_examples(
    customers: DataFrame, features: Sequence[str], *columns: str
) -> DataFrame:
    return materialize(
        customers.selectExpr(
            "as_of", "profile_id", f"array({', '.join(features)}) AS inputs", *columns
        )
    )


def _fit_glm(train_df: DataFrame, family: str) -> Column:
    """Fit a generalised linear model and return its linear predictor, excluding ``offset``.

    Iteratively reweighted least squares needs under ten passes, where gradient methods need dozens. Falls
    back to the smoothed mean if the training set is empty or the label is constant.
    """
    sum_exprs = [f"coalesce(sum({term}), 0)" for term in ("label", "exp(offset)")]
    row_count, label_sum, exposure, label_varies = train_df.selectExpr(
        "count(*)", *sum_exprs, "min(label) < max(label)"
    ).first()
    if not label_varies:
        mean = (label_sum + 1) / (exposure + 2)
        return log(lit(mean / (1 - mean) if family == "binomial" else mean))
    regression = GeneralizedLinearRegression(
        family=family, offsetCol="offset", regParam=PRIOR_CASES / row_count, tol=1e-2
    )
    model = regression.fit(
        train_df.select(
            "label", "offset", array_to_vector(col("inputs")).alias("features")
        )
    )
    terms = [
        f"inputs[{index}] * {weight!r}D"
        for index, weight in enumerate(model.coefficients.toArray().tolist())
    ]
    return expr(f"{' + '.join(terms)} + {model.intercept!r}D")
