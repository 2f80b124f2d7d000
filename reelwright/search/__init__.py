"""Nearest-neighbour joins over sparse term vectors and dense embeddings."""
