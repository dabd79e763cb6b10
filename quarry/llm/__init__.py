"""Operators that turn a crawl of text documents into language-model training data.

Each module holds one operator over DataFrames of documents; ``jobs`` binds them
to the tables of a folder. Python workers import this package, so it must be on
their path.
"""
