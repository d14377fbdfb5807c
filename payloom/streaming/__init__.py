"""Structured Streaming jobs that update tables incrementally. Results don't depend on arrival order or batching."""
