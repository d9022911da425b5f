"""Structured Streaming ingestion of newly landed feed files."""
