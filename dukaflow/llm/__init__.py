"""Operators for preparing language-model training text at corpus scale.

Each module holds one operator on DataFrames and, where it has one, the query
that applies it to a whole table. Nothing outside this package imports it.
"""
