"""Preparing text corpora for training language models: cleaning, deduplication, filtering, tokenising.

Every operator takes DataFrames and returns DataFrames. ``jobs`` applies each
one to the tables of an input folder.
"""
