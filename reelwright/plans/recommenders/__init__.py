"""Queries that train, evaluate and serve the movie and series recommenders."""
