"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents (``doc_id``, ``text``) or
vectors; ``queries`` applies them to stored tables.
"""
