"""Operators that prepare web text for training language models.

Each module holds one operator on DataFrames; ``queries`` applies them to the
stored tables. Nothing else in the library depends on this package.
"""
