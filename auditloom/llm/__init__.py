"""Preparation of text corpora for training language models.

The operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. All of
them process the full text, treat null text as empty and accept an empty DataFrame. Extra columns
are allowed: when an operator adds a column, it overwrites any input column of the same name.

Nothing else in the library depends on this package.
"""
