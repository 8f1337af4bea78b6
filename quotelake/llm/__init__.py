"""Operators that turn a crawl into training data: extraction, filtering, deduplication, scoring and packing.

Nothing else in the library imports this package. A document table has ``doc_id`` (long) and ``text``
columns. Operators select only the columns they need, so extra columns can't cause name collisions.
Null text is treated as an empty string.
"""
