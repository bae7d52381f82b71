"""Jobs that replay the snapshot receiver's request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.operators.receiver import DEFAULT_BUCKET, outcome_counts, published_entries, replay
from moodtide.sources.tables import read_table


def _replayed(spark: SparkSession, tables_dir: str, bucket_size: int) -> DataFrame:
    log = read_table(spark, tables_dir, "receiver_log").select("receiver", "event_id", "path", "body")
    return replay(log, bucket_size)


def receiver_snapshots(spark: SparkSession, tables_dir: str, bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Every snapshot the receiver published: ``receiver, close_event_id, position, entry``."""
    return published_entries(_replayed(spark, tables_dir, bucket_size))


def published_documents(entries: DataFrame) -> DataFrame:
    """Each publication as the document readers load: ``receiver, close_event_id, document``.

    Entries are joined in position order; an empty publication gives ``[]``.
    Readers take, per receiver, the document with the greatest
    ``close_event_id``, which wholly replaces the earlier ones.
    """
    items = F.array_sort(F.collect_list(F.when(F.col("position").isNotNull(), F.struct("position", "entry"))))
    grouped = entries.groupBy("receiver", "close_event_id").agg(items.alias("_items"))
    body = F.concat_ws(",", F.transform("_items", lambda x: x["entry"]))
    return grouped.select("receiver", "close_event_id", F.concat(F.lit("var data = ["), body, F.lit("];")).alias("document"))


def receiver_current_document(spark: SparkSession, tables_dir: str, bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """The document each receiver serves now: its newest publication.

    ``receiver, close_event_id, document``. Only the newest publication of
    each receiver is gathered: its close id is found with a per-receiver
    maximum, and the entries are cut to it with a semi-join before grouping.
    """
    entries = receiver_snapshots(spark, tables_dir, bucket_size)
    newest = entries.groupBy("receiver").agg(F.max("close_event_id").alias("close_event_id"))
    return published_documents(entries.join(newest, ["receiver", "close_event_id"], "left_semi"))


def receiver_protocol_audit(spark: SparkSession, tables_dir: str, bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Per receiver, how many requests had each outcome: ``receiver, outcome, requests``."""
    return outcome_counts(_replayed(spark, tables_dir, bucket_size))
