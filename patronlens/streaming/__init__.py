"""Streaming jobs. Each incrementally updates tables under ``output`` and returns the main one."""

from patronlens.streaming.community import (
    stream_daily_activity,
    stream_engagement_events,
    stream_engagement_scores,
)
from patronlens.streaming.matching import stream_activity_dedup, stream_contest_comments
from patronlens.streaming.orders import stream_lapse_alerts, stream_rfm_upsert

__all__ = [
    "stream_activity_dedup",
    "stream_contest_comments",
    "stream_daily_activity",
    "stream_engagement_events",
    "stream_engagement_scores",
    "stream_lapse_alerts",
    "stream_rfm_upsert",
]
