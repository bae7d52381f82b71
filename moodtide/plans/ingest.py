"""Ingest jobs: scanning, splitting good from bad, encoding and capturing messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.functions import messages as M
from moodtide.operators.capture import first_n
from moodtide.operators.fence import with_fenced_columns
from moodtide.operators.messages import classify, distinct_messages
from moodtide.sinks.batches import BatchLog
from moodtide.sinks.tables import fresh_path, replace_table, work_path
from moodtide.sinks.topic import StoredTopic
from moodtide.sources.tables import read_messages, read_table
from moodtide.sources.topic import DEFAULT_TOPIC, MESSAGE_SCHEMA, records_stream, set_aside, topic_messages
from moodtide.streaming.jobs import REPLAY_TRIGGER, start, store_messages


def json_lines_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages read with the declared post schema: ``seq, corrupt, id, text, screen_name, lang``.

    ``corrupt`` is true when the message is not a JSON object; the other
    fields are then NULL. Notices are objects, so they are not corrupt.
    """
    msgs = classify(read_messages(spark, tables_dir), fields=("id", "text", "screen_name", "lang"), any_object=True)
    return distinct_messages(
        msgs.select("seq", (~F.col("is_object")).alias("corrupt"), "id", "text", "screen_name", "lang")
    )


def quarantine_malformed(spark: SparkSession, tables_dir: str, table: str = "quarantine") -> DataFrame:
    """Write malformed messages to a quarantine table and return it: ``seq, arrival_ts, raw``.

    Good and bad message counts of the run are recorded next to the table
    in ``<table>_counts`` as ``good, bad``.
    """
    judged = with_fenced_columns(read_messages(spark, tables_dir), {"valid": M.is_json_text(F.col("raw"))})
    counts = judged.select("seq", "valid").distinct().agg(F.count_if("valid").alias("good"), F.count_if(~F.col("valid")).alias("bad"))
    counts.write.mode("overwrite").parquet(work_path(spark, "tables", f"{table}_counts"))
    return replace_table(distinct_messages(judged.where("NOT valid").drop("valid")), work_path(spark, "tables", table))


def json_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record as ASCII-only JSON of ``id``, ``text``, ``screen_name`` (nulls kept): ``seq, json``."""
    msgs = classify(read_messages(spark, tables_dir), fields=("id", "text", "screen_name"), any_object=True)
    records = msgs.where(F.col("kind") == M.RECORD)
    body = F.to_json(
        F.struct("id", "text", "screen_name"),
        {"ignoreNullFields": "false", "writeNonAsciiCharacterAsCodePoint": "true"},
    )
    return distinct_messages(records.select("seq", body.alias("json")))


def capture_first_n(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """The first ``n`` messages by arrival (then ``seq``), nothing filtered: ``seq, arrival_ts, raw``.

    Keys are chosen by a top-N over narrow columns and the rows fetched by a
    broadcast semi-join of those ``n`` keys, so the feed is never shuffled.
    """
    return first_n(read_messages(spark, tables_dir), n).select("seq", "arrival_ts", "raw")


def topic_subscribe(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Subscribe to the topic as a stream and store its messages: ``partition, offset, arrival_ts, raw``.

    Each micro-batch also stores how many records were set aside because their
    value is missing or isn't UTF-8.
    """
    run = fresh_path(spark, "streams", "topic-subscribe")
    stored = BatchLog(spark, f"{run}/messages", MESSAGE_SCHEMA)
    records = records_stream(spark, tables_dir, file_pattern="topic_records.parquet")
    start(records, f"{run}/checkpoint", foreach_batch=store_messages(stored, topic), trigger=REPLAY_TRIGGER).awaitTermination()
    return stored.read()


def topic_set_aside_counts(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """How many records of the topic were set aside, by reason."""
    return set_aside(read_table(spark, tables_dir, "topic_records"), topic).groupBy("reason").count()


def json_decode(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Each record's value parsed and told apart: ``partition, offset, kind, id, text``."""
    msgs = topic_messages(read_table(spark, tables_dir, "topic_records"), topic)
    return classify(msgs, fields=("id", "text")).select("partition", "offset", "kind", "id", "text")


def feed_to_topic(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC, folder: str | None = None) -> DataFrame:
    """Publish every valid message, unkeyed, as ASCII JSON to a new stored topic: ``seq, key, value, topic``.

    ``sinks.topic.write_to_topic`` sends such records to a broker. Malformed
    messages are skipped; the log of the topic in ``folder`` has how many.
    """
    stored = StoredTopic(spark, folder or fresh_path(spark, "topics", topic), topic)
    stored.publish(distinct_messages(read_messages(spark, tables_dir)), 0)
    return stored.log.read().select("seq", "key", "value", "topic")
