"""Structured Streaming ingest of arrival files as they land."""
