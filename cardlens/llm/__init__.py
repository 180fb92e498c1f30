"""Preparation of text corpora for language-model training: quality rules, deduplication, tokenizing, packing,
archives, scoring and nearest-neighbour search over documents. Nothing else in the library depends on it."""
