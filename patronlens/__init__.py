"""Behavioural customer segmentation on Spark.

``plans`` contains the queries, ``jobs`` and ``streaming`` write and publish their results, and
``models`` provides machine learning alternatives to the fixed rules.
"""

from patronlens.errors import SegmentationError
from patronlens.scratch import scratch_scope
from patronlens.session import build_session
from patronlens.settings import TenantSettings
from patronlens.sources import Warehouse

__all__ = [
    "SegmentationError",
    "TenantSettings",
    "Warehouse",
    "build_session",
    "scratch_scope",
]
