"""Operators for preparing text corpora: duplicates, contamination, personal data, licences,
language, perplexity, mixing and chat formatting.

Every operator takes DataFrames and column names and returns a DataFrame; ``queries`` applies them to
the tables of a folder.
"""
