"""Structured Streaming versions of crash counts, make totals and unit deduplication."""
