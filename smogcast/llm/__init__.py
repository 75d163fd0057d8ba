"""Operators for preparing text corpora: cleaning, deduplication, archives and tokens."""
