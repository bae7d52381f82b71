"""What whole discussions around tracked posts sound like."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.functions.messages import RECORD
from moodtide.functions.text import DEFAULT_KEYWORDS, mentions_any
from moodtide.operators.components import components
from moodtide.operators.counts import label_counts_with_flag
from moodtide.operators.messages import classify
from moodtide.operators.scoring import score_text
from moodtide.sinks.tables import Scratch, fresh_path, replace_table
from moodtide.sources.tables import read_lexicon, read_messages


def thread_sentiment(spark: SparkSession, tables_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Posts per label over each discussion with a kept post: ``thread_id, sentiment, count``.

    A discussion is all posts that answers link, directly or through others,
    in either direction. Its ``thread_id`` is the smallest id in it, even if that
    post was never received. A post received several times counts as its
    first ``seq``. Posts without text link others but aren't counted.
    """
    posts = classify(read_messages(spark, tables_dir), fields=("id", "answered_id", "text")).where((F.col("kind") == RECORD) & F.col("id").isNotNull())
    labelled = score_text(posts.select("seq", "id", "answered_id", "text"), read_lexicon(spark, tables_dir), key="seq")
    kept = F.coalesce(mentions_any(F.col("text"), keywords), F.lit(False)).alias("kept")
    narrow = labelled.select("id", F.struct("seq", "answered_id", "sentiment", kept).alias("post"))
    with Scratch(spark, "threads") as scratch:
        first = scratch.store(narrow.groupBy("id").agg(F.min("post").alias("post")).select("id", "post.*"), "posts")
        roots = components(first.select(F.col("id").alias("a"), F.col("answered_id").alias("b")), scratch)
        threads = first.join(roots.withColumnRenamed("node", "id"), "id", "left").withColumn("thread_id", F.coalesce("root", "id"))
        return replace_table(label_counts_with_flag(threads, "kept", ["thread_id"]), fresh_path(spark, "tables", "thread-sentiment"))
