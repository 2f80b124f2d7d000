"""Queries that populate and search the vector store of overview embeddings."""
