"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames and a query that applies it to a
folder of tables (``documents``, ``pages``, ``conversations``, ``benchmark``,
``labels``). Nothing else in the library imports this package.
"""
