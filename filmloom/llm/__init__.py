"""Operators that turn crawled pages and documents into training data for language models.

Each operator takes and returns DataFrames. ``queries`` applies them to a directory of tables, and
this package's ``README.md`` documents each one. Nothing else in the library depends on this package.
"""
