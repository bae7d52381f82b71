"""Keyword sentiment tracking over feeds of short posts, on Spark."""
