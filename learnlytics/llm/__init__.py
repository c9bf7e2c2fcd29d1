"""Operators that prepare text corpora for training language models.

Every operator takes a DataFrame of documents (``doc_id``, ``text`` and, where
named, ``source``) and works on whole texts. Nothing else in the library
depends on this package.
"""
