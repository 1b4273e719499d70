"""Operators that prepare text corpora, pages, conversations and vectors for model training."""
