"""Preparing text corpora for language models: cleaning, deduplication,
tokens, packing, scoring and search over tables of documents."""
