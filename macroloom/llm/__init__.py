"""Operators that turn a raw corpus into training data for language models.

Documents have an integer ``doc_id`` and a ``text`` column. Embeddings have an integer ``vec_id``
and an ``embedding`` column. Unless an operator documents otherwise, words are delimited by ASCII
whitespace. Nothing else in the library depends on this subpackage.
"""
