"""Incremental maintenance driven by Structured Streaming."""
