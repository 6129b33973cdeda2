"""Preparation of training text for language models: filtering, deduplication, search, encoding and packing."""
