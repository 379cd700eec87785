"""Structured Streaming ingestion and continuously maintained summaries."""
