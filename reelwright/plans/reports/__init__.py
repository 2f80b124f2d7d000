"""Queries for the chart dashboard and the catalog pages."""
