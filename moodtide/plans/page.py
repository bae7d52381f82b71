"""The whole live run, from the landed feed to the page."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodtide.functions.text import DEFAULT_KEYWORDS
from moodtide.operators.receiver import published_entries, replay
from moodtide.operators.reports import with_report_columns
from moodtide.sinks.publish import WindowRequests, in_turn, print_counts, requested_window_end
from moodtide.sinks.tables import fresh_path
from moodtide.sinks.topic import StoredTopic
from moodtide.sources.tables import read_lexicon
from moodtide.streaming import jobs
from moodtide.streaming.jobs import DEFAULT_DELAY, REPLAY_TRIGGER


def publish_feed(messages: DataFrame, topic: StoredTopic, checkpoint: str, trigger=None):
    """Stream the landed feed to a stored topic, each ``seq`` once."""
    return jobs.start(jobs.first_deliveries(messages), checkpoint, foreach_batch=topic.publish, trigger=trigger)


def count_topic(
    topic: StoredTopic, lexicon, requests: WindowRequests, checkpoint: str, keywords: Sequence[str] = DEFAULT_KEYWORDS,
    delay: str = DEFAULT_DELAY, max_files_per_trigger: int | None = None, trigger=None,
):
    """Count a stored topic's windows as a stream; print them and send each closed one to the receiver."""
    records = topic.log.stream(max_files_per_trigger)
    return jobs.topic_window_query(records, lexicon, in_turn(requests, print_counts), checkpoint, topic=topic.topic, keywords=keywords, delay=delay, trigger=trigger)


def page_rows(requests: DataFrame) -> DataFrame:
    """What the page has shown, by replaying the receiver: one row per published window and label.

    ``window_end, sentiment, count, emoji, color, percent, caption`` and
    ``current``, true for the newest window, which replaced the others.
    """
    entries = published_entries(replay(requests.select("receiver", "event_id", "path", "body"))).where("entry IS NOT NULL")
    counts = entries.select(requested_window_end("close_event_id").alias("window_end"), F.from_json("entry", "sentiment string, count bigint").alias("row")).select("window_end", "row.*")
    rows = with_report_columns(counts.withColumn("total", F.sum("count").over(Window.partitionBy("window_end"))))
    newest = requests.agg(F.max(requested_window_end("event_id"))).first()[0]
    return rows.select("window_end", "sentiment", "count", "emoji", "color", "percent", "caption", (F.col("window_end") == F.lit(newest)).alias("current"))


def feed_to_page(
    spark: SparkSession, tables_dir: str, delay: str = DEFAULT_DELAY, keywords: Sequence[str] = DEFAULT_KEYWORDS, folder: str | None = None
) -> DataFrame:
    """Publish the feed to a topic, count its windows, and show each closed one on the page (see ``page_rows``).

    Two streams: the feed to a stored topic, and the topic to the receiver's
    requests. Each has its own checkpoint in ``folder``; a run there goes on
    where the last one stopped. Malformed messages aren't published; the topic's
    log has their number.
    """
    run = folder or fresh_path(spark, "streams", "feed-to-page")
    topic, requests = StoredTopic(spark, f"{run}/topic"), WindowRequests(spark, run)
    feed = jobs.landing_stream(spark, tables_dir, file_pattern="messages.parquet")
    publish_feed(feed, topic, f"{run}/checkpoint-feed", REPLAY_TRIGGER).awaitTermination()
    count_topic(topic, read_lexicon(spark, tables_dir), requests, f"{run}/checkpoint-topic", keywords, delay, trigger=REPLAY_TRIGGER).awaitTermination()
    return page_rows(requests.log.read())
