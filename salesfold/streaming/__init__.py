"""Structured Streaming jobs over the change feed: ingest, archive and live daily sales."""
