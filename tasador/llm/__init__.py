"""Preparation of training text: cleaning, deduplication, tokenizing, scoring and search."""
