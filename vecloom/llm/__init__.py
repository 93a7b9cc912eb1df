"""Corpus operators for training data: deduplication, filtering, tokenising, sharding and packing."""
