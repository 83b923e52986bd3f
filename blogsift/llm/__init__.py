"""Preparation of language-model training text: cleaning, deduplication, scoring, mixing, tokenizing and search.

Every operator takes and returns DataFrames; ``jobs`` applies them to a folder of tables.  Rows
are handled one by one, so repeated rows give repeated results; columns that an operator does
not name are ignored, whatever they are called.
"""
