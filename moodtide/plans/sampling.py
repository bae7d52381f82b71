"""Sampled feed jobs: a uniform sample and label shares estimated from it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.functions.text import DEFAULT_KEYWORDS
from moodtide.operators.counts import label_counts_with_total
from moodtide.operators.messages import distinct_messages
from moodtide.operators.sampling import bernoulli_sample
from moodtide.plans.feed import labelled_posts
from moodtide.sources.tables import read_lexicon, read_messages

DEFAULT_SEED = 20_260_302


def feed_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = DEFAULT_SEED) -> DataFrame:
    """Each message (distinct ``seq``) kept independently with probability ``fraction``."""
    sampled = bernoulli_sample(read_messages(spark, tables_dir), fraction, seed)
    return distinct_messages(sampled.select("seq", "arrival_ts", "raw"))


def sampled_sentiment_shares(
    spark: SparkSession, tables_dir: str, fraction: float = 0.5, seed: int = DEFAULT_SEED,
    keywords: Sequence[str] = DEFAULT_KEYWORDS,
) -> DataFrame:
    """Each label's share of kept posts, estimated from a sample: ``sentiment, sampled, share``."""
    sampled = bernoulli_sample(read_messages(spark, tables_dir), fraction, seed)
    labels = labelled_posts(sampled, read_lexicon(spark, tables_dir), keywords, columns=("seq", "sentiment"))
    counted = label_counts_with_total(labels)
    return counted.select(
        "sentiment",
        F.col("count").alias("sampled"),
        (F.col("count").cast("double") / F.col("total").cast("double")).alias("share"),
    )
