"""Operators that prepare text for training language models.

Every operator takes and returns Spark DataFrames.  A *documents* table has at
least ``doc_id`` and ``text``; further columns are allowed everywhere.
"""
