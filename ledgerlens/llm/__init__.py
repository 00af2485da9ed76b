"""Preparing text, pages and embeddings for training language models at scale.

Every operator takes DataFrames and returns DataFrames; ``queries`` applies
them to whole tables.  Nothing outside this subpackage depends on it.
"""
