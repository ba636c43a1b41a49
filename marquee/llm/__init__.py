"""Operators that prepare text and embeddings for training language models.

Each module holds one operator and, at its end, the query that applies it to
whole tables of a folder. Nothing outside this subpackage imports it.
"""
