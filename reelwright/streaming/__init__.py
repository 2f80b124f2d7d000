"""Structured Streaming pipelines that incrementally update a warehouse."""
