"""Preparing text and vectors for training language models.

Each module holds one operator on DataFrames; ``queries`` applies them to the
tables of a data folder.  Documents have ``doc_id`` and ``text`` columns; any
further columns pass through untouched where an operator returns documents.
"""
