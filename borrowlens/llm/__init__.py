"""Operators for preparing language-model training data: filters, duplicates, tokens, packing."""
