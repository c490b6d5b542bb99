"""Structured Streaming jobs: the lake load, live tables and alerts."""
