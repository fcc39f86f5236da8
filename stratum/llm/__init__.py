"""Operators for preparing text corpora: deduplication, scoring, filtering, extraction and packing."""
