"""Preparing text corpora for language-model training: deduplication, filtering, extraction, counting and mixing."""
