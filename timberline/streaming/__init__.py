"""Incremental file ingest and per-micro-batch merges (Structured Streaming)."""

from timberline.streaming.ingest import BronzeLayout, full_refresh, ingest_files, start_ingest
from timberline.streaming.upsert import stream_merge

__all__ = ["BronzeLayout", "ingest_files", "start_ingest", "full_refresh", "stream_merge"]
