"""Continuous ingestion and continuously maintained marts with Structured Streaming."""
