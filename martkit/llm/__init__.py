"""Operators that prepare text collections for training language models.

Each module holds one operator with its own general interface; :mod:`martkit.llm.queries` applies
them to the tables ``documents``, ``pages``, ``labels`` and ``benchmark``.
"""
