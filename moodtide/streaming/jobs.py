"""Structured Streaming jobs over the landed feed and the message topic.

Every job is a plain streaming query: a source, the same column functions
as the batch jobs, one stateful operator, and a sink with a checkpoint, so
it can be stopped after any micro-batch and restarted without repeating or
losing input.

Jobs without time windows drop redeliveries by ``seq`` alone (``first_deliveries``),
so a message may be as late as it likes. Window jobs keep the ids and labels of
tracked posts, per window, until the window closes: a late post still counts
in every window that is open, and state doesn't grow with the feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodtide.functions.messages import MALFORMED
from moodtide.functions.scoring import Lexicon
from moodtide.functions.text import DEFAULT_KEYWORDS, mentions_any
from moodtide.operators.counts import HOURLY
from moodtide.operators.fence import with_fenced_columns
from moodtide.operators.messages import classify, kept_posts
from moodtide.operators.scoring import score_text
from moodtide.sinks.batches import BatchLog
from moodtide.sinks.publish import Sink
from moodtide.sources.tables import MESSAGES_SCHEMA, table_stream
from moodtide.sources.topic import DEFAULT_TOPIC, topic_messages, with_decoded_value

DEFAULT_DELAY = "7 hours"
MALFORMED_MESSAGES = f"{MESSAGES_SCHEMA}, reason string"
LIVE_TRIGGER = {"processingTime": "1 second"}
REPLAY_TRIGGER = {"availableNow": True}


def landing_stream(
    spark: SparkSession, folder: str, file_pattern: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The landed feed as a stream of ``seq, arrival_ts, raw`` (Parquet files in ``folder``)."""
    return table_stream(spark, MESSAGES_SCHEMA, folder, file_pattern, max_files_per_trigger)


def first_deliveries(stream: DataFrame) -> DataFrame:
    """Drop rows whose ``seq`` was already seen, however long ago; ``arrival_ts`` plays no part.

    Files may be read in any order, so no row counts as late. State holds every
    ``seq`` and grows with the feed: a long one should keep it on disk, with
    RocksDB as ``spark.sql.streaming.stateStore.providerClass``.
    """
    return stream.dropDuplicates(["seq"])


def labelled_stream(messages: DataFrame, lexicon: Lexicon, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Kept, labelled posts of a message stream: ``seq, sentiment``."""
    return score_text(kept_posts(messages.select("seq", "raw"), keywords).select("seq", "text"), lexicon).select("seq", "sentiment")


def closed_window_counts(
    messages: DataFrame,
    lexicon: Lexicon,
    keywords: Sequence[str] = DEFAULT_KEYWORDS,
    delay: str = DEFAULT_DELAY,
    size_s: int = HOURLY[0],
    slide_s: int = HOURLY[1],
    key: Sequence[str] = (),
) -> DataFrame:
    """Label counts per sliding window, each emitted once: when the newest ``arrival_ts`` is ``delay`` past its end.

    A kept post becomes one row for each of its windows, and event time is the
    window's end. So a late post is only missing from windows that have
    closed. Rows with the same ``key`` are one message. Every message, kept or
    not, also moves the clock, by a row that is dropped after the watermark.
    """
    parsed = classify(messages.select(*key, "arrival_ts", "raw"))
    kept = (F.col("kind") == "record") & mentions_any(F.col("text"), keywords)
    labelled = score_text(parsed.select(*key, "arrival_ts", F.when(kept, F.col("text")).alias("text")), lexicon)

    arrival, us = F.unix_micros("arrival_ts"), 1_000_000
    entry = lambda end_us, label: F.struct(F.timestamp_micros(end_us).alias("window_end"), label.alias("label"))
    clock = F.array(entry(arrival + size_s * us, F.lit(None).cast("string")))
    last_start = arrival - F.pmod(arrival, F.lit(slide_s * us))
    ends = F.transform(F.sequence(F.lit(1), F.lit(size_s // slide_s)), lambda k: entry(last_start + k.cast("bigint") * slide_s * us, F.col("sentiment")))
    windows = F.when(F.col("sentiment").isNull(), clock).otherwise(F.concat(clock, ends))
    rows = labelled.select(*key, F.inline(windows)).withWatermark("window_end", f"{delay} {size_s} seconds")

    counted = with_fenced_columns(rows, {"sentiment": F.col("label")}, keep=[*key, "window_end"]).where("sentiment IS NOT NULL")
    if key:
        counted = counted.dropDuplicates([*key, "window_end"])
    counts = counted.groupBy("window_end", "sentiment").agg(F.count(F.lit(1)).alias("count"))
    return counts.select((F.col("window_end") - F.expr(f"INTERVAL {size_s} SECONDS")).alias("window_start"), "window_end", "sentiment", "count")


def start(
    df: DataFrame,
    checkpoint: str,
    *,
    foreach_batch: Sink | None = None,
    fmt: str | None = None,
    path: str | None = None,
    output_mode: str = "append",
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start a query with a checkpoint; ``trigger`` defaults to one-second micro-batches."""
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or LIVE_TRIGGER))
    if name:
        writer = writer.queryName(name)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    elif fmt:
        writer = writer.format(fmt)
        if path:
            writer = writer.option("path", path)
    return writer.start()


def feed_ingest_query(stream: DataFrame, out: str, checkpoint: str, delay: str = DEFAULT_DELAY, trigger=None) -> StreamingQuery:
    """Land each distinct message once as Parquet (file sink: exactly once across restarts)."""
    deduped = first_deliveries(stream).select("seq", "arrival_ts", "raw")
    return start(deduped, checkpoint, fmt="parquet", path=out, trigger=trigger)


def archive_sink_query(stream: DataFrame, out: str, checkpoint: str, delay: str = DEFAULT_DELAY, trigger=None) -> StreamingQuery:
    """Append each distinct message to an archive folder as JSON lines, exactly once."""
    deduped = first_deliveries(stream).select("seq", "raw")
    return start(deduped, checkpoint, fmt="json", path=out, trigger=trigger)


def landing_window_query(
    stream: DataFrame,
    lexicon: Lexicon,
    publish: Sink,
    checkpoint: str,
    *,
    keywords: Sequence[str] = DEFAULT_KEYWORDS,
    delay: str = DEFAULT_DELAY,
    trigger=None,
) -> StreamingQuery:
    """Hourly sliding label counts of the landed feed, each closed window published once."""
    counts = closed_window_counts(stream, lexicon, keywords, delay, key=["seq"])
    return start(counts, checkpoint, foreach_batch=publish, trigger=trigger)


def topic_window_query(
    records: DataFrame,
    lexicon: Lexicon,
    publish: Sink,
    checkpoint: str,
    *,
    topic: str = DEFAULT_TOPIC,
    keywords: Sequence[str] = DEFAULT_KEYWORDS,
    delay: str = DEFAULT_DELAY,
    trigger=None,
) -> StreamingQuery:
    """Hourly sliding label counts of the topic on broker time, each closed window published once.

    A value repeated at another offset is another record and counts again.
    """
    counts = closed_window_counts(topic_messages(records, topic), lexicon, keywords, delay)
    return start(counts, checkpoint, foreach_batch=publish, trigger=trigger)


def topic_landing_query(records: DataFrame, out: str, checkpoint: str, topic: str = DEFAULT_TOPIC, trigger=None) -> StreamingQuery:
    """Land the topic's messages as Parquet exactly once (offsets are checkpointed)."""
    return start(topic_messages(records, topic), checkpoint, fmt="parquet", path=out, trigger=trigger)


def running_counts_query(
    stream: DataFrame,
    lexicon: Lexicon,
    table: str,
    checkpoint: str,
    *,
    keywords: Sequence[str] = DEFAULT_KEYWORDS,
    delay: str = DEFAULT_DELAY,
    trigger=None,
) -> StreamingQuery:
    """Running label counts over the whole stream, rewritten every micro-batch (complete mode).

    The state is one row per label; each batch replaces ``table`` with the
    current counts.
    """
    counts = first_deliveries(labelled_stream(stream, lexicon, keywords)).groupBy("sentiment").agg(F.count(F.lit(1)).alias("count"))

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    return start(counts, checkpoint, foreach_batch=replace, output_mode="complete", trigger=trigger)


def store_messages(log: BatchLog, topic: str = DEFAULT_TOPIC) -> Sink:
    """``foreachBatch`` function that stores the topic's messages, and counts records it ``read`` and those it set aside."""

    def store(records: DataFrame, batch_id: int) -> None:
        missing = F.col("value").isNull()
        counts = with_decoded_value(records, topic).agg(
            F.count(F.lit(1)).alias("read"), F.count_if(missing).alias("null_value"), F.count_if(~missing & F.col("raw").isNull()).alias("not_utf8")
        )
        log.append(batch_id, topic_messages(records, topic), **counts.first().asDict())

    return store


SET_ASIDE_RECORDS = "partition int, offset bigint, timestamp timestamp, reason string"


def malformed_messages(stream: DataFrame) -> DataFrame:
    """Messages of the landed feed that aren't one JSON text, each ``seq`` once: ``seq, arrival_ts, raw, reason``."""
    found = classify(stream.select("seq", "arrival_ts", "raw"), fields=()).where(F.col("kind") == MALFORMED)
    return first_deliveries(found.select("seq", "arrival_ts", "raw", F.col("kind").alias("reason")))


def set_aside_query(rejected: DataFrame, log: BatchLog, checkpoint: str, trigger=None) -> StreamingQuery:
    """Store the rows of ``rejected`` (with a ``reason``), and with each micro-batch how many there were for each reason."""

    def store(rows: DataFrame, batch_id: int) -> None:
        counts = {r.reason: r["count"] for r in rows.groupBy("reason").count().collect()}
        if counts:
            log.append(batch_id, rows, **counts)

    return start(rejected, checkpoint, foreach_batch=store, trigger=trigger)
