"""Structured Streaming jobs: sensor ingestion with replay-safe sinks, trip file and row streams."""
