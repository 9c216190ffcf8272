"""Operators that turn raw documents, pages and conversations into training data.

Each module holds one operator with its own interface; :mod:`wxarchive.llm.jobs`
has the runnable jobs over the ``documents``, ``pages``, ``conversations``,
``embeddings`` and ``labels`` tables.
"""
