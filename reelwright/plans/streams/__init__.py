"""Queries that read their input as a stream and return the table they maintain."""
