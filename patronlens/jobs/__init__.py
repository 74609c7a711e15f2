"""Batch jobs. Each writes its result under ``output``, then reads it back and returns it."""

from patronlens.jobs.backfill import (
    engagement_backfill,
    segment_backfill,
    segment_spells,
)
from patronlens.jobs.incremental import (
    incremental_engagement_refresh,
    incremental_rfm_merge,
    latest_order_merge,
)
from patronlens.jobs.purge import deleted_member_purge
from patronlens.jobs.quarantine import order_quarantine
from patronlens.jobs.tenants import (
    tenant_engagement_backfill,
    tenant_segment_backfill,
    tenant_segments,
)

__all__ = [
    "deleted_member_purge",
    "engagement_backfill",
    "incremental_engagement_refresh",
    "incremental_rfm_merge",
    "latest_order_merge",
    "order_quarantine",
    "segment_backfill",
    "segment_spells",
    "tenant_engagement_backfill",
    "tenant_segment_backfill",
    "tenant_segments",
]
