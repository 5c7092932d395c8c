"""Continuous detection and ingestion with Structured Streaming."""
