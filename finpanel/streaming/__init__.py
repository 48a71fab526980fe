"""Continuous ingestion of landed payloads with Structured Streaming."""
