"""Operators for preparing text corpora: cleaning, deduplication, search and mixing.

Every operator takes DataFrames and returns DataFrames.  ``queries`` applies
each of them to a whole table with production parameters.
"""
