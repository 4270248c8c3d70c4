"""Operators that prepare large text corpora for language-model training.

Each module holds one operator: a function from DataFrame to DataFrame with
its own parameters, and the query that applies it to a folder of tables.
Nothing else in the library imports this subpackage.
"""
