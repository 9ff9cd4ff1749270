"""Preparation of text corpora for language-model training: dedup, filters, mixing, tokens."""
