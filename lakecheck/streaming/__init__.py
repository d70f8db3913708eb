"""Structured Streaming versions of the ingest, validation and change-feed jobs."""
