"""Corpus preparation for language-model training: filtering, deduplication, search, tokenization and packing.

Operators take DataFrames and read only the columns they name, so extra input columns never cause name collisions.
``queries`` applies each operator to a directory of tables. Nothing else in the library imports this package.
"""
