"""Preparing text corpora and embeddings for model training.

Sharding, near-duplicate grouping, language identification, source mixing,
token counting, subword encoding, archive revisits, repeated passages and
quality rules. Nothing else in the library imports this subpackage.
"""
