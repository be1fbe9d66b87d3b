"""Operators that prepare a text corpus for training language models.

Documents are DataFrames with an integer `doc_id` and a `text` column. Nothing else in the library imports this package.
"""
