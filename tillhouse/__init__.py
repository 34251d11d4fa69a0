"""A retail sales warehouse on Spark: from raw point-of-sale exports to a star schema, marts and streaming tables."""

__version__ = "0.1.0"
