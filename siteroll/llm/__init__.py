"""Operators that prepare a text corpus for training a language model.

They work on DataFrames with a ``doc_id`` and a ``text`` (or a ``vec_id`` and an ``embedding``) and
are independent of the registry jobs, which never import them.
"""
