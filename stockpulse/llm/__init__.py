"""Preparing documents for language-model training: filters, near duplicates, redaction, tokens and packing."""
