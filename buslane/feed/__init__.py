"""Parsing, validation and ingestion of responses from the polled vehicle feed."""
