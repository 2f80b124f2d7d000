"""Queries that extract raw downloads and load them into the staging tables."""
