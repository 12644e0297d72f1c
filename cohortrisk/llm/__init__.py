"""Operators that prepare a text corpus for training language models.

They take a documents table with ``doc_id`` and ``text`` columns; see ``corpus`` for how they
handle nulls, duplicate rows and extra columns. ``queries`` applies each one to a stored table.
Nothing else in the library depends on this package.
"""
