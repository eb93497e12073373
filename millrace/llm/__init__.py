"""Operators that prepare text for training language models: extraction, quality, tokens,
duplicates, personal data and packing. Nothing else in the library imports this package."""
