"""Operators that turn a document collection into training data for language models.

Each module holds one operator on DataFrames; `queries` applies them to whole tables.
"""
