"""One labelled store of tracked posts, from everything that was received."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.functions.messages import DELETE, RECORD, post_time
from moodtide.functions.scoring import Lexicon
from moodtide.functions.text import DEFAULT_KEYWORDS, mentions_any
from moodtide.operators.messages import classify
from moodtide.operators.post_store import PLACE, PostStore
from moodtide.operators.scoring import score_text
from moodtide.sinks.tables import fresh_path
from moodtide.sources.archive import archive_documents
from moodtide.sources.tables import read_lexicon, read_messages, read_table
from moodtide.sources.topic import topic_messages


def _place(source: int, name: Column | None = None, part: Column | None = None, position: Column | None = None) -> Column:
    none = F.lit(None)
    return F.struct(F.lit(source), *(none if c is None else c for c in (name, part, position))).cast(PLACE).alias("place")


def received(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message with the ``place`` it was received at: the feed, then the topic, then the archives."""
    feed = read_messages(spark, tables_dir).select(_place(0, position=F.col("seq")), "raw")
    topic = topic_messages(read_table(spark, tables_dir, "topic_records")).select(_place(1, part=F.col("partition"), position=F.col("offset")), "raw")
    documents = archive_documents(read_table(spark, tables_dir, "archive_files"))
    archives = documents.select(_place(2, name=F.col("file_name"), position=F.col("doc_index")), F.col("doc").alias("raw"))
    return feed.unionByName(topic).unionByName(archives)


def take_in(store: PostStore, messages: DataFrame, lexicon: Lexicon, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> None:
    """Merge ``messages (place, raw)`` into the store: its kept posts, and the delete notices."""
    parsed = classify(messages, fields=("id", "text", "timestamp_ms", "deleted_id"), any_object=True)
    posts = parsed.where((F.col("kind") == RECORD) & F.col("id").isNotNull() & mentions_any(F.col("text"), keywords))
    mentions = score_text(posts.select(F.col("id").alias("post_id"), "place", "text", post_time(F.col("timestamp_ms")).alias("posted_at")), lexicon, key="place")
    deleted = parsed.where((F.col("kind") == DELETE) & F.col("deleted_id").isNotNull()).select(F.col("deleted_id").alias("post_id"))
    store.merge(mentions.drop("polarity"), deleted)


def tracked_post_store(
    spark: SparkSession, tables_dir: str, folder: str | None = None, keywords: Sequence[str] = DEFAULT_KEYWORDS
) -> DataFrame:
    """Each tracked post once, without those their authors deleted: ``post_id, text, sentiment, posted_at, copies``.

    Posts come from the feed, the topic and the capture archives. ``folder`` is
    a store to go on with: a run adds what is new and removes posts whose delete
    notice has come since. Without it a new store is made.
    """
    store = PostStore(spark, folder or fresh_path(spark, "tables", "tracked-posts"))
    take_in(store, received(spark, tables_dir), read_lexicon(spark, tables_dir), keywords)
    return store.posts()
