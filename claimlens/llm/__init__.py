"""Operators that prepare text corpora for language-model training.

Each module holds one operator as functions on DataFrames; ``queries`` applies
them to the tables of a folder.  Documents are rows with ``doc_id`` and
``text``; other columns are carried along or ignored, never required.
"""
