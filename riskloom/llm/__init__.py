"""Operators for preparing language-model training text.

Each module holds one operator over a table of documents; ``jobs`` applies them to the tables of
a folder.  Operators take the columns they need by name and return the id with their own results,
so further columns of the input never clash with theirs.
"""
