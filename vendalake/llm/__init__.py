"""Corpus preparation for language-model training: cleaning, deduplication, tokenisation, packing."""
