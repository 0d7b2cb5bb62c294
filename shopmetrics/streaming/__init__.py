"""Structured Streaming jobs: collector, daily-active dedup with bounded
state, live counts, and the batch repair for launches too late for the stream."""
