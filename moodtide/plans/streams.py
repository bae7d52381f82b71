"""Streaming and publication jobs, run to completion over stored input.

Each job runs its streaming query with an ``availableNow`` trigger (all
input available now, in as many micro-batches as the source limits allow)
into a new folder under the shared checkpoint folder, then returns what was
landed or published as a batch DataFrame. The same query functions run
live with one-second micro-batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodtide.functions.text import DEFAULT_KEYWORDS
from moodtide.operators.counts import HOURLY, sliding_label_counts
from moodtide.operators.ordinal import positions
from moodtide.plans.feed import labelled_posts
from moodtide.sinks.batches import BatchLog
from moodtide.sinks.publish import (
    FolderTransport, SnapshotPublisher, WindowRequests, committed_counts, in_turn, print_counts, push_rows, received_rows,
)
from moodtide.sinks.tables import fresh_path
from moodtide.sources.tables import read_lexicon, read_messages
from moodtide.sources.topic import records_stream, set_aside
from moodtide.streaming import jobs
from moodtide.streaming.jobs import DEFAULT_DELAY, REPLAY_TRIGGER, landing_stream


def _messages_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_stream(spark, tables_dir, file_pattern="messages.parquet")


def _topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records_stream(spark, tables_dir, file_pattern="topic_records.parquet")


def feed_ingest(spark: SparkSession, tables_dir: str, delay: str = DEFAULT_DELAY) -> DataFrame:
    """The landed feed read as a stream, one row per distinct ``seq``: ``seq, arrival_ts, raw``."""
    run = fresh_path(spark, "streams", "feed-ingest")
    q = jobs.feed_ingest_query(_messages_stream(spark, tables_dir), f"{run}/out", f"{run}/checkpoint", delay, REPLAY_TRIGGER)
    q.awaitTermination()
    return spark.read.parquet(f"{run}/out").select("seq", "arrival_ts", "raw")


def stream_archive_sink(spark: SparkSession, tables_dir: str, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Landed messages appended to an archive folder as JSON lines by a stream: ``seq, raw``."""
    run = fresh_path(spark, "streams", "archive-sink")
    q = jobs.archive_sink_query(_messages_stream(spark, tables_dir), f"{run}/archive", f"{run}/checkpoint", delay, REPLAY_TRIGGER)
    q.awaitTermination()
    return spark.read.schema("seq bigint, raw string").json(f"{run}/archive")


def topic_landing_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic landed into a table by a stream: ``partition, offset, arrival_ts, raw``."""
    run = fresh_path(spark, "streams", "topic-landing")
    q = jobs.topic_landing_query(_topic_stream(spark, tables_dir), f"{run}/table", f"{run}/checkpoint", trigger=REPLAY_TRIGGER)
    q.awaitTermination()
    return spark.read.parquet(f"{run}/table").select("partition", "offset", "arrival_ts", "raw")


def landing_window_sentiment(
    spark: SparkSession, tables_dir: str, delay: str = DEFAULT_DELAY, keywords: Sequence[str] = DEFAULT_KEYWORDS, folder: str | None = None
) -> DataFrame:
    """Streaming hourly label counts over landed files, each closed window published once.

    A second stream sets malformed messages aside in ``set-aside`` of the run's
    ``folder`` and counts them.
    """
    run = folder or fresh_path(spark, "streams", "landing-windows")
    stream = _messages_stream(spark, tables_dir)
    aside = BatchLog(spark, f"{run}/set-aside", jobs.MALFORMED_MESSAGES)
    queries = [
        jobs.set_aside_query(jobs.malformed_messages(stream), aside, f"{run}/checkpoint-set-aside", REPLAY_TRIGGER),
        jobs.landing_window_query(
            stream, read_lexicon(spark, tables_dir), in_turn(SnapshotPublisher(f"{run}/published")), f"{run}/checkpoint",
            keywords=keywords, delay=delay, trigger=REPLAY_TRIGGER,
        ),
    ]
    for q in queries:
        q.awaitTermination()
    return committed_counts(spark, f"{run}/published").select("window_start", "window_end", "sentiment", "count")


def topic_window_sentiment(
    spark: SparkSession, tables_dir: str, delay: str = DEFAULT_DELAY, keywords: Sequence[str] = DEFAULT_KEYWORDS, folder: str | None = None
) -> DataFrame:
    """Streaming hourly label counts of the topic on broker time, each closed window published once.

    The newest counts of each micro-batch are printed. In the run's ``folder``,
    ``receiver`` has every window as requests to a receiver, begin and end
    around its rows, and ``set-aside`` the records that aren't messages.
    """
    run = folder or fresh_path(spark, "streams", "topic-windows")
    records = _topic_stream(spark, tables_dir)
    aside = BatchLog(spark, f"{run}/set-aside", jobs.SET_ASIDE_RECORDS)
    publish = in_turn(SnapshotPublisher(f"{run}/published"), WindowRequests(spark, f"{run}/receiver"), print_counts)
    queries = [
        jobs.set_aside_query(set_aside(records, malformed=True), aside, f"{run}/checkpoint-set-aside", REPLAY_TRIGGER),
        jobs.topic_window_query(
            records, read_lexicon(spark, tables_dir), publish, f"{run}/checkpoint", keywords=keywords, delay=delay, trigger=REPLAY_TRIGGER
        ),
    ]
    for q in queries:
        q.awaitTermination()
    return committed_counts(spark, f"{run}/published").select("window_start", "window_end", "sentiment", "count")


def stream_running_counts(
    spark: SparkSession, tables_dir: str, delay: str = DEFAULT_DELAY, keywords: Sequence[str] = DEFAULT_KEYWORDS
) -> DataFrame:
    """Running label counts over the whole message stream: ``sentiment, count``."""
    run = fresh_path(spark, "streams", "running-counts")
    q = jobs.running_counts_query(
        _messages_stream(spark, tables_dir), read_lexicon(spark, tables_dir), f"{run}/current", f"{run}/checkpoint",
        keywords=keywords, delay=delay, trigger=REPLAY_TRIGGER,
    )
    q.awaitTermination()
    return spark.read.parquet(f"{run}/current").select("sentiment", "count")


def _parse_delay_seconds(delay: str) -> int:
    n, unit = delay.split()
    return int(n) * {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s")]


def stream_late_rows(
    spark: SparkSession, tables_dir: str, delay: str = "10 minutes", keywords: Sequence[str] = DEFAULT_KEYWORDS,
    bucket_size: int = 1 << 20,
) -> DataFrame:
    """How many landed messages arrive too late for a watermark ``delay``.

    A message is late when its ``arrival_ts`` is older than the newest
    ``arrival_ts`` among messages with a smaller ``seq``, minus the delay.
    Columns: ``delay_seconds, messages, late_messages, late_kept_posts``.
    The running maximum is a two-level scan over ``seq`` buckets.
    """
    delay_us = _parse_delay_seconds(delay) * 1_000_000
    msgs = read_messages(spark, tables_dir).select("seq", "arrival_ts").distinct()
    kept = labelled_posts(read_messages(spark, tables_dir), read_lexicon(spark, tables_dir), keywords, columns=("seq",))
    b = msgs.withColumn("_bucket", F.floor(F.col("seq") / F.lit(bucket_size))).withColumn("_us", F.unix_micros("arrival_ts"))
    per_bucket = b.groupBy("_bucket").agg(F.max("_us").alias("_bmax"))
    carry = per_bucket.select(
        "_bucket", F.max("_bmax").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry")
    )
    in_bucket = Window.partitionBy("_bucket").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    scanned = b.join(carry, "_bucket").withColumn("_prev", F.greatest(F.max("_us").over(in_bucket), F.col("_carry")))
    flagged = scanned.withColumn("late", F.coalesce(F.col("_us") < F.col("_prev") - F.lit(delay_us), F.lit(False)))
    flagged = flagged.join(kept.withColumn("kept", F.lit(True)), "seq", "left")
    return flagged.agg(
        F.lit(delay_us // 1_000_000).cast("bigint").alias("delay_seconds"),
        F.count(F.lit(1)).alias("messages"),
        F.count_if("late").alias("late_messages"),
        F.count_if(F.col("late") & F.coalesce(F.col("kept"), F.lit(False))).alias("late_kept_posts"),
    )


def _hourly_counts(spark: SparkSession, tables_dir: str, keywords: Sequence[str]) -> DataFrame:
    posts = labelled_posts(read_messages(spark, tables_dir), read_lexicon(spark, tables_dir), keywords,
                           columns=("seq", "arrival_ts", "sentiment"))
    return sliding_label_counts(posts, *HOURLY)


def snapshot_publish(spark: SparkSession, tables_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Publish every hourly window's counts as committed snapshots; return all committed rows.

    The batch is published twice, as a retried batch would be; the second
    publication finds the commit marker and changes nothing.
    """
    folder = fresh_path(spark, "published", "hourly")
    publisher = SnapshotPublisher(folder)
    counts = _hourly_counts(spark, tables_dir, keywords)
    publisher(counts, 0)
    publisher(counts, 0)
    return committed_counts(spark, folder).select("window_end", "sentiment", "count")


def push_counts(spark: SparkSession, tables_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Push every hourly count row from the executors, twice; return what the receiver keeps.

    The transport here appends deliveries to a folder, and the receiver keeps
    one row per ``(window_end, sentiment)``.
    """
    folder = fresh_path(spark, "received", "pushes")
    counts = _hourly_counts(spark, tables_dir, keywords)
    transport = FolderTransport(folder)
    push_rows(counts, transport)
    push_rows(counts, transport)
    return received_rows(spark, folder)


def _kind_order():
    return F.when(F.col("kind") == "begin", 0).when(F.col("kind") == "row", 1).otherwise(2)


def slide_event_order(spark: SparkSession, tables_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """The begin / rows / end event sequence for every hourly window, in time order.

    Columns: ``event_index, window_end, kind, sentiment, count``. Event
    numbers are consecutive across all windows and are assigned by a
    bucketed prefix count (per day of ``window_end``), not a single task.
    """
    counts = _hourly_counts(spark, tables_dir, keywords).select("window_end", "sentiment", "count")
    rows = counts.select("window_end", F.lit("row").alias("kind"), "sentiment", "count")
    ends = counts.select("window_end").distinct()
    marks = ends.select("window_end", F.explode(F.array(F.lit("begin"), F.lit("end"))).alias("kind"),
                        F.lit(None).cast("string").alias("sentiment"), F.lit(None).cast("bigint").alias("count"))
    events = rows.unionByName(marks)
    day = F.floor(F.unix_seconds("window_end") / F.lit(86400))
    numbered = positions(events, [F.col("window_end"), _kind_order(), F.col("sentiment")], day, name="event_index")
    return numbered.select(F.col("event_index").cast("bigint"), "window_end", "kind", "sentiment", "count")
