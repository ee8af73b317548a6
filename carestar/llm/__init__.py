"""Corpus preparation for language-model training: extraction, filtering, deduplication, packing, archives."""
