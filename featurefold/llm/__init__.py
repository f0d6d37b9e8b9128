"""Operators for preparing large text corpora: filtering, deduplication, mixing and tokenising.

Every operator takes and returns DataFrames and reads columns by name, so a table may carry further
columns. ``queries`` applies each of them to whole tables with its production parameters.
"""
