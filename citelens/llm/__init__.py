"""Operators for preparing text corpora that language models train on.

Each module holds one operator that takes and returns Spark DataFrames;
``queries`` applies each of them to the tables of a folder. Operators read
only the columns they name and return a fixed set of columns, so surplus
columns of the input never clash with theirs.
"""
