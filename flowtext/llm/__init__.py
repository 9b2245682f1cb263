"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface; ``jobs`` applies them to
the ``documents`` table. Documents are rows with ``doc_id`` and ``text`` and any
further columns.
"""
