"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function from a documents DataFrame (at least
``doc_id`` and ``text``) to a DataFrame of results, and a query that applies it
to the ``documents`` table of a data folder.
"""
