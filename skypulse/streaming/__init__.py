"""Structured Streaming jobs: scoring, windows, keyed buffers, sinks and restarts."""
