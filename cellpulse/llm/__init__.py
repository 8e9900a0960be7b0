"""Preparation of text corpora for language-model training: deduplication,
filters, decontamination, tokenisation and sharding.

Every operator reads the columns it needs by name and returns its own columns
only, so further columns of the input never clash with the results.
"""
