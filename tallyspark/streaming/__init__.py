"""Continuous invoice ingestion with Structured Streaming."""
