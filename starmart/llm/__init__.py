"""Corpus preparation for language-model training: archives, filters, dedup, packing."""
