"""Operators that prepare text corpora for language model training. See this package's README.md.

Nothing else in the library imports this package. Operators that add columns overwrite input columns
with the same name and preserve all others.
"""
