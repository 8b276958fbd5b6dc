"""Preparation of text corpora for language-model training: duplicates, quality, safety, mixing, sharding."""
