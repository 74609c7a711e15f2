"""Forecasts and ML models that complement the rule-based scoring and segmentation."""

from patronlens.models.clusters import rfm_clusters
from patronlens.models.forecast import segment_forecast
from patronlens.models.predictions import churn_model, future_revenue_model
from patronlens.models.weights import learned_event_weights

__all__ = [
    "churn_model",
    "future_revenue_model",
    "learned_event_weights",
    "rfm_clusters",
    "segment_forecast",
]
