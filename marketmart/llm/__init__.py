"""Preparation of language-model training data: filters, near-copies, packing, files."""
