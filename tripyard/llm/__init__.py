"""Preparing text and vectors for model training: cleaning, deduplication, mixing, tokens, search."""
