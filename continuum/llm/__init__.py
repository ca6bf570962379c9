"""Training-data operators for text corpora: scoring, deduplication, filtering, search and encoding.

Nothing else in the library imports this package.
"""
