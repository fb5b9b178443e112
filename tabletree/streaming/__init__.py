"""Structured Streaming versions of trip ingest, scoring, hourly counts and log parsing."""
