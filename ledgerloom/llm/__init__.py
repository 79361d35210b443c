"""Operators that prepare a text corpus for language-model training.

They take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, and process each text without
truncation. Any other column, regardless of its name, is ignored by reporting operators and passed through by
operators that return documents. Nothing else in Ledgerloom depends on this package.
"""
