"""Operators that prepare a text corpus for training language models.

Operators take DataFrames and add columns to them. Input columns are preserved unless a result column has the
same name, in which case they are overwritten. Nothing else in the library depends on this package.
"""
