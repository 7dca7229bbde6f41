"""Operators that prepare a text corpus for training language models.

Unless noted otherwise, operators take a DataFrame with an integer ``doc_id`` and a ``text`` column.
``queries`` applies each operator to a data directory. Nothing outside this package depends on it.
"""
