"""Operators that prepare a text corpus for training language models.

They select only the columns they need, so extra input columns cannot collide with internal ones.
Nothing else in the library imports this package.
"""
