"""Operators for preparing text, vectors and web pages as training data.

Each module holds one operator with a general interface over DataFrames;
``jobs`` applies them to stored tables.
"""
