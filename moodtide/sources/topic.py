"""The message topic: records in the layout of Spark's Kafka source.

``subscribe`` reads a live topic through the Kafka source (the connector
must be on the classpath); ``records_stream`` replays a stored table of
records with the same columns. ``topic_messages`` turns either into raw
messages: records of the topic whose value is valid UTF-8 become
``raw``; null and undecodable values are set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.functions.messages import is_json_text
from moodtide.operators.fence import with_fenced_columns
from moodtide.sources.tables import table_stream

DEFAULT_TOPIC = "tweets2"
RECORD_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
)
MESSAGE_SCHEMA = "partition int, offset bigint, arrival_ts timestamp, raw string"


def subscribe(spark: SparkSession, bootstrap_servers: str, topic: str = DEFAULT_TOPIC, **options: str) -> DataFrame:
    """A streaming DataFrame of the topic's records (Kafka source)."""
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("subscribe", topic)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def records_stream(spark: SparkSession, folder: str, file_pattern: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay stored topic records (Parquet, Kafka layout) as a stream."""
    return table_stream(spark, RECORD_SCHEMA, folder, file_pattern, max_files_per_trigger)


def with_decoded_value(records: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Records of ``topic`` with ``raw`` (the value as UTF-8 text, NULL when null or undecodable)."""
    of_topic = records.where(F.col("topic") == F.lit(topic))
    return of_topic.withColumn("raw", F.try_validate_utf8(F.col("value").cast("string")))


def topic_messages(records: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """``partition, offset, arrival_ts, raw`` for each decodable record of the topic."""
    decoded = with_decoded_value(records, topic)
    return decoded.where(F.col("raw").isNotNull()).select(
        "partition", "offset", F.col("timestamp").alias("arrival_ts"), "raw"
    )


def set_aside(records: DataFrame, topic: str = DEFAULT_TOPIC, malformed: bool = False) -> DataFrame:
    """Records of the topic that cannot become messages, with the ``reason``; on request also ``malformed`` ones."""
    raw = F.col("raw")
    reason = F.when(F.col("value").isNull(), F.lit("null_value")).when(raw.isNull(), F.lit("not_utf8"))
    if malformed:
        reason = reason.when(~is_json_text(raw), F.lit("malformed"))
    judged = with_fenced_columns(with_decoded_value(records, topic), {"reason": reason}, keep=["partition", "offset", "timestamp"])
    return judged.where("reason IS NOT NULL")
