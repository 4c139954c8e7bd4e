"""Readers of landing feeds, feed descriptors and published tables."""
