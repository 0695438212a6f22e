"""Operators that turn a corpus of documents into training data for language models.

The rest of the library does not depend on this package. Operators take DataFrames with a ``text`` column and, where
results reference documents, an integer ``doc_id``.
"""
