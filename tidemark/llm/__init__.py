"""Operators that prepare text corpora, embeddings and web pages for training language models.

``queries`` applies each operator to its table; the other modules hold the
operators themselves, which take and return DataFrames.
"""
