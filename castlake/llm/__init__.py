"""Preparing text corpora for training language models.

Each module holds one operator that takes and returns DataFrames: quality
scoring, line and passage deduplication, near-duplicate groups, benchmark
decontamination, source mixing, main-text extraction, archive conversion,
vector search and removal of personal data.  ``jobs`` applies them to tables.
"""
