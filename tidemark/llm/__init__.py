"""Preparing text corpora for training language models: scoring, cleaning, deduplicating and packing documents."""
