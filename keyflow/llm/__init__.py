"""Operators that prepare text corpora for language-model training: filtering, deduplication, scoring and mixing."""
