"""Structured Streaming variants of ingest, deduplication, upsert and audit views."""
