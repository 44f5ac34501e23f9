"""Structured Streaming: bronze ingestion of landed files and the incremental silver merge."""
