"""Spark pipelines for ingestion, reporting, recommendation and retrieval over a streaming service's catalog."""

__version__ = "0.1.0"
