"""Operators for preparing text corpora: deduplication, filtering, scans, counts, mixing and archives.

Each module holds one operator over DataFrames; ``jobs`` applies them to the
tables of a data folder.
"""
