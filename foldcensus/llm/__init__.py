"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with ``doc_id`` and ``text``. Nothing else in the library imports this package.
"""
