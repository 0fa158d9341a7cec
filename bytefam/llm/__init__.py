"""Preparation of text corpora for training language models: dedup, scoring, tokens, packing, search."""
