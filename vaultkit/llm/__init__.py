"""Preparation of text corpora for language-model training: filters, duplicates, packing, shards."""
