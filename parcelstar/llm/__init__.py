"""Operators that prepare a text corpus for training language models.

They take DataFrames with the columns ``doc_id`` and ``text``, and require the ``llm`` extra.
Nothing else in the library depends on them.
"""
