"""Operators for preparing text corpora: packing, extraction, deduplication, filtering, search."""
