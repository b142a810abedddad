"""Operators that clean and prepare text corpora for language-model training.

Each module holds one operator and the query that applies it to a table folder.
"""
