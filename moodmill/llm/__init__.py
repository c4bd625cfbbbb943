"""Corpus preparation for language model training: extraction, filtering, deduplication, mixing and tokenisation.

The rest of the library does not depend on this package.
"""
