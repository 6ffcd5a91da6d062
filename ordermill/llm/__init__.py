"""Operators that prepare a text corpus for training language models.

Input DataFrames must have ``doc_id`` and ``text`` columns; some operators also use ``lang`` and
``source``. Nothing else in the library imports this package.
"""
