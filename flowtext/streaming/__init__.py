"""Structured Streaming: file sources and running, complete-mode aggregations."""
