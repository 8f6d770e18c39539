"""Operators for preparing training text: deduplication, filtering, scoring, sharding, packing."""
