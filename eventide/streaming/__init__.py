"""Structured Streaming forms: ingestion, resumable loads and sinks."""
