"""Operators that prepare text corpora for training language models.

Deduplication, licence scans, nearest neighbours, quality scoring, byte-pair
encoding, sharding, language-model scoring, benchmark decontamination and
URL filters, each a function from DataFrames to a DataFrame. ``jobs`` holds
the runs of these operators over whole input tables.
"""
