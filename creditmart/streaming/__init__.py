"""Structured Streaming jobs and the bucketed state tables they upsert."""
