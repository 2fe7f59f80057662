"""Operators that prepare document collections for language-model training.

Every operator takes a DataFrame and column names, reads only those columns
(so extra columns cannot clash with its own), and returns one DataFrame.
"""
