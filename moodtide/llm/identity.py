"""Tell documents apart when their ``doc_id`` is missing or repeated."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def document_key() -> Column:
    """A 64-bit key of ``doc_id`` and ``text``, never null. Rows that are equal in both have the same."""
    return F.xxhash64("doc_id", F.lit(0), "text")


def document_order() -> Column:
    """Sorts by ``doc_id``. Documents without one come last; equal ids are sorted by key."""
    return F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", document_key().alias("key"))
