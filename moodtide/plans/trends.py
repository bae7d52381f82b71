"""Which posts drive the mood, when it turns, and which hashtags to track next."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodtide.functions.messages import RECORD
from moodtide.functions.text import DEFAULT_KEYWORDS, mentions_any
from moodtide.operators.messages import classify, distinct_messages
from moodtide.operators.scoring import score_text
from moodtide.plans.feed import feed_labelled_posts
from moodtide.sinks.tables import fresh_path, replace_table
from moodtide.sources.tables import read_lexicon, read_messages

HOUR = 3600
DAY_HOURS = 24


def sentiment_alerts(
    spark: SparkSession, tables_dir: str, factor: float = 3.0, days: int = 7, keywords: Sequence[str] = DEFAULT_KEYWORDS
) -> DataFrame:
    """Hours in which a label has far more kept posts than usual: ``hour_start, sentiment, count, expected``.

    ``expected`` is the label's mean count at the same UTC hour of the
    ``days`` days before. An alert exceeds it by more than ``factor`` times
    its square root (of 1 at least). The feed's first ``days`` days only
    serve as history. Posts without an arrival time are left out.
    """
    hour_of = lambda ts: F.floor(F.unix_seconds(ts) / HOUR)
    posts = feed_labelled_posts(spark, tables_dir, keywords, columns=("seq", "arrival_ts", "sentiment"))
    counts = posts.where("arrival_ts IS NOT NULL").groupBy(hour_of(F.col("arrival_ts")).alias("hour"), "sentiment").agg(F.count(F.lit(1)).alias("count"))
    # One row per day in each of these partitions, however many posts there are.
    before = Window.partitionBy("sentiment", F.pmod("hour", F.lit(DAY_HOURS))).orderBy("hour").rangeBetween(-days * DAY_HOURS, -1)
    judged = counts.withColumn("expected", F.coalesce(F.sum("count").over(before), F.lit(0)) / F.lit(float(days)))
    first_hour = read_messages(spark, tables_dir).agg(hour_of(F.min("arrival_ts"))).first()[0]
    unusual = F.col("count") - F.col("expected") > factor * F.sqrt(F.greatest("expected", F.lit(1.0)))
    return judged.where(unusual & (F.col("hour") >= F.lit(first_hour).cast("long") + days * DAY_HOURS)).select(
        F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start"), "sentiment", "count", "expected"
    )


def top_shared_posts(
    spark: SparkSession, tables_dir: str, k: int = 10, keywords: Sequence[str] = DEFAULT_KEYWORDS
) -> DataFrame:
    """The ``k`` most shared kept posts of each label: ``sentiment, place, post_id, text, shares``.

    ``shares`` counts the different posts that share a post, with or without
    text or keyword. A post received several times has the text and label of
    its first ``seq``. Ties go to the smaller ``post_id``.
    """
    posts = classify(read_messages(spark, tables_dir), fields=("id", "text", "shared_id")).where((F.col("kind") == RECORD) & F.col("id").isNotNull())
    shares = posts.where("shared_id != id").select("shared_id", "id").distinct().groupBy("shared_id").agg(F.count(F.lit(1)).alias("shares"))
    kept = posts.where(mentions_any(F.col("text"), keywords)).select("seq", "id", "text")
    first = kept.groupBy("id").agg(F.min(F.struct("seq", "text")).alias("first")).select(F.col("first.seq").alias("seq"), F.col("id").alias("post_id"), "first.text")
    shared = score_text(first.join(shares, F.col("post_id") == F.col("shared_id")), read_lexicon(spark, tables_dir), key="seq")
    place = F.row_number().over(Window.partitionBy("sentiment").orderBy(F.desc("shares"), "post_id"))
    return shared.withColumn("place", place).where(F.col("place") <= k).select("sentiment", "place", "post_id", "text", "shares")


def keyword_candidates(spark: SparkSession, tables_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Hashtags of kept posts that no keyword covers yet: ``hashtag, posts, tracked, lift``.

    ``posts`` counts the posts with text that have the hashtag, ``tracked`` the
    kept ones among them. ``lift`` is the share of kept posts among ``posts``,
    divided by their share among all posts with text: above 1 the hashtag
    belongs to the tracked conversation. Case doesn't matter.
    """
    posts = classify(read_messages(spark, tables_dir), fields=("text", "hashtags")).where((F.col("kind") == RECORD) & F.col("text").isNotNull())
    tags = F.array_distinct(F.transform(F.coalesce("hashtags", F.array().cast("array<string>")), F.upper))
    new = F.filter(tags, lambda tag: (tag != "") & ~mentions_any(tag, keywords))
    narrow = distinct_messages(posts.select("seq", mentions_any(F.col("text"), keywords).alias("kept"), new.alias("tags")))
    # One more entry per post, without a hashtag, counts all posts in the same pass.
    entries = narrow.select("kept", F.explode(F.concat("tags", F.array(F.lit(None).cast("string")))).alias("hashtag"))
    counts = entries.groupBy("hashtag").agg(F.count(F.lit(1)).alias("posts"), F.count_if("kept").alias("tracked")).where("tracked > 0")
    counts = replace_table(counts, fresh_path(spark, "tables", "hashtag-counts"))
    total = counts.where("hashtag IS NULL").first()
    usual = total.tracked / total.posts if total else None
    return counts.where("hashtag IS NOT NULL").withColumn("lift", F.col("tracked") / F.col("posts") / F.lit(usual).cast("double"))
