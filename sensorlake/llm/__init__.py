"""Preparation of text corpora for training language models: filtering, deduplication, mixing, formatting and packing.

Nothing else in the library depends on this package. Its README describes the operators and their shared conventions.
"""
