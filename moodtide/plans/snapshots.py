"""Jobs over published snapshot documents: entries, counts, shares, report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.functions import report as RP
from moodtide.operators.reports import with_report_columns
from moodtide.sources.snapshots import snapshot_entries, with_entries
from moodtide.sources.tables import read_table


def _entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "snapshot_docs").select("snapshot_id", "document")
    return snapshot_entries(docs, ["snapshot_id"])


def snapshot_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per snapshot entry: ``snapshot_id, position, sentiment, count_text``."""
    return _entries(spark, tables_dir).select("snapshot_id", "position", "sentiment", "count_text")


def parse_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each entry's count read by its leading integer: ``snapshot_id, position, count_text, count``."""
    return _entries(spark, tables_dir).select("snapshot_id", "position", "count_text", "count")


def display_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each entry's emoji and colour: ``snapshot_id, position, sentiment, emoji, color``."""
    e = _entries(spark, tables_dir)
    return e.select("snapshot_id", "position", "sentiment",
                    RP.emoji(F.col("sentiment")).alias("emoji"), RP.color(F.col("sentiment")).alias("color"))


def total_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot, its number of entries and the sum of readable counts: ``snapshot_id, entries, total``."""
    docs = read_table(spark, tables_dir, "snapshot_docs").select("snapshot_id", "document")
    return with_entries(docs).select("snapshot_id", F.col("n_entries").alias("entries"), "total")


def sentiment_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each entry's percentage of its snapshot's total: ``snapshot_id, position, count, total, share``."""
    e = _entries(spark, tables_dir)
    return e.select("snapshot_id", "position", "count", "total",
                    RP.share(F.col("count"), F.col("total")).alias("share"))


def percent_caption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each entry's share as ``NN.NN%`` and its caption: ``snapshot_id, position, percent, caption``."""
    e = with_report_columns(_entries(spark, tables_dir))
    return e.select("snapshot_id", "position", "percent", "caption")


def snapshot_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows for each receiver's newest snapshot.

    The newest snapshot per receiver is found with a ``max_by`` aggregate
    (partial aggregation, so a receiver with many snapshots is not one task)
    and selected with a semi-join; its entries are then reported.
    """
    docs = read_table(spark, tables_dir, "snapshot_docs").select("snapshot_id", "receiver", "written_at", "document")
    newest = docs.groupBy("receiver").agg(
        F.max_by("snapshot_id", F.struct("written_at", "snapshot_id")).alias("snapshot_id")
    )
    latest = docs.join(newest.select("snapshot_id"), "snapshot_id", "left_semi")
    rows = with_report_columns(snapshot_entries(latest, ["receiver"]))
    return rows.select("receiver", "position", "sentiment", "count", "emoji", "color", "percent", "caption")
