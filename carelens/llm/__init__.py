"""Preparing text corpora for language-model training.

Each module holds one operator from DataFrame to DataFrame; ``jobs`` applies
them to the ``documents``, ``benchmark`` and ``pages`` tables of a folder.
Nothing else in the library imports this package.
"""
