"""Preparing text, pages and embeddings for training language models.

Each module holds one operator on DataFrames; ``queries`` applies them to the
tables of a data folder. Nothing outside this package imports it.
"""
