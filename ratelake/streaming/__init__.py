"""Structured Streaming consumers of the curated-listing topic."""
