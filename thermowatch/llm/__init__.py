"""Operators that turn a text corpus into training data for language models.

Documents are rows with an integer `doc_id` and a `text`. Unless documented otherwise, an operator returns one row per
input row, treats null text as empty, passes other columns through, and overwrites any column with the same name as one
of its outputs. Spans are zero-based, end-exclusive code point offsets.
"""
