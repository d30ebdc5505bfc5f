"""Preparation of text corpora for language-model training: identification, filtering, deduplication,
scoring, packing, formatting and encoding of whole document tables."""
