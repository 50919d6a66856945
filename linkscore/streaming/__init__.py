"""Structured Streaming jobs that maintain tables from the collaboration feed."""

from linkscore.streaming.feed import FeedJob, read_feed
from linkscore.streaming.graph_state import (
    CommonNeighbourScores,
    LinkHistory,
    VertexDegrees,
)
from linkscore.streaming.ingest import EdgeIngest
from linkscore.streaming.monitors import CoreEntries, DailyHitRate

__all__ = [
    "CommonNeighbourScores",
    "CoreEntries",
    "DailyHitRate",
    "EdgeIngest",
    "FeedJob",
    "LinkHistory",
    "VertexDegrees",
    "read_feed",
]
