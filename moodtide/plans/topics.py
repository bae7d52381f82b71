"""Per-topic jobs: each tracked topic has its own keyword list.

Topics and their terms are configuration (the ``watch_terms`` table). Each
topic becomes one keyword alternation in the plan, so a post is tested
against every topic in one pass and tagged with the topics it matches;
posts matching no topic are dropped before scoring.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.functions.scoring import Lexicon
from moodtide.functions.text import keyword_pattern
from moodtide.operators.counts import HOURLY, label_counts, sliding_label_counts
from moodtide.operators.fence import with_fenced_columns
from moodtide.operators.messages import distinct_messages, posts_with_text
from moodtide.operators.reports import with_report_columns
from moodtide.operators.scoring import score_text
from moodtide.operators.tagging import topic_pairs
from moodtide.sources.tables import read_lexicon, read_messages, read_watch_terms


def topic_posts(messages: DataFrame, topics: Mapping[str, Sequence[str]] | DataFrame, lexicon: Lexicon) -> DataFrame:
    """One row per (post, topic) it belongs to: ``seq, arrival_ts, topic, sentiment``.

    ``topics`` maps each topic to its terms, or is a ``topic, term`` table
    too large to embed, which is matched by a join (same result).
    """
    posts = posts_with_text(messages).select("seq", "arrival_ts", "text")
    if isinstance(topics, DataFrame):
        pairs = topic_pairs(posts, topics)
        tagged = posts.join(pairs, "seq", "left_semi")
        scored = distinct_messages(score_text(tagged, lexicon, key="seq").select("seq", "arrival_ts", "sentiment"))
        return scored.join(pairs, "seq").select("seq", "arrival_ts", "topic", "sentiment")
    upper, tags = F.col("_upper"), []
    for topic, terms in sorted(topics.items()):
        pattern = keyword_pattern(terms)
        if pattern is not None:
            tags.append(F.when(upper.rlike(pattern), F.lit(topic)))
    if not tags:
        return messages.sparkSession.createDataFrame([], "seq bigint, arrival_ts timestamp, topic string, sentiment string")
    # The text is upper-cased once and matched once per topic, not again in the filter.
    tagged = with_fenced_columns(with_fenced_columns(posts, {"_upper": F.upper("text")}), {"_topics": F.array_compact(F.array(*tags))})
    tagged = tagged.where(F.size("_topics") > 0).drop("_upper")
    scored = score_text(tagged, lexicon, key="seq").select("seq", "arrival_ts", "_topics", "sentiment")
    return distinct_messages(scored).select("seq", "arrival_ts", F.explode("_topics").alias("topic"), "sentiment")


def _topic_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_posts(read_messages(spark, tables_dir), read_watch_terms(spark, tables_dir), read_lexicon(spark, tables_dir))


def topic_sentiment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per label for each tracked topic: ``topic, sentiment, count``."""
    return label_counts(_topic_posts(spark, tables_dir), keys=["topic"])


def topic_hour_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding one-hour counts per label for each topic: ``topic, window_start, window_end, sentiment, count``."""
    counted = sliding_label_counts(_topic_posts(spark, tables_dir), *HOURLY, keys=["topic"])
    return counted.select("topic", "window_start", "window_end", "sentiment", "count")


def topic_window_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hourly window of each topic as the page shows it.

    ``topic, window_start, window_end, sentiment, count, total, emoji, color,
    percent, caption``; shares are of the topic's own window total.
    """
    counted = sliding_label_counts(_topic_posts(spark, tables_dir), *HOURLY, keys=["topic"], with_total=True)
    return with_report_columns(counted).select(
        "topic", "window_start", "window_end", "sentiment", "count", "total", "emoji", "color", "percent", "caption"
    )
