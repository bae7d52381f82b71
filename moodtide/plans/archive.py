"""Archive jobs: scanning capture archives, counting them, and appending to archives."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.functions.messages import post_time
from moodtide.functions.text import DEFAULT_KEYWORDS, mentions_any
from moodtide.operators.capture import first_n
from moodtide.operators.counts import DAILY, label_counts, sliding_label_counts
from moodtide.operators.messages import classify, distinct_messages
from moodtide.operators.scoring import score_text
from moodtide.sinks.archive import append_indented, append_json_lines, read_json_lines
from moodtide.sinks.tables import fresh_path, printed, work_path
from moodtide.sources.archive import archive_documents
from moodtide.sources.tables import read_lexicon, read_messages, read_table


def pretty_archive_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document of every capture file: ``file_name, doc_index, doc, valid``."""
    files = read_table(spark, tables_dir, "archive_files").select("file_name", "content")
    return archive_documents(files)


def _archive_posts(spark: SparkSession, tables_dir: str, keywords: Sequence[str]) -> DataFrame:
    """Kept post documents with labels and ``post_ts`` (from ``timestamp_ms``, NULL when unreadable)."""
    docs = pretty_archive_scan(spark, tables_dir).where("valid")
    posts = classify(docs, raw_col="doc", fields=("text", "timestamp_ms"))
    kept = posts.where((F.col("kind") == "record") & F.col("text").isNotNull() & mentions_any(F.col("text"), keywords))
    kept = kept.withColumn("post_ts", post_time(F.col("timestamp_ms")))
    return score_text(
        kept.select("file_name", "doc_index", "text", "post_ts"), read_lexicon(spark, tables_dir), key=("file_name", "doc_index")
    )


def archive_sentiment_counts(spark: SparkSession, tables_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Kept post documents per label over every archive file, printed and returned: ``sentiment, count``.

    Repeated documents count each time; invalid ones are left out (see
    ``archive_set_aside`` for their number).
    """
    return printed(label_counts(_archive_posts(spark, tables_dir, keywords)), "archive-counts")


def archive_set_aside(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many archive documents were invalid and set aside."""
    return pretty_archive_scan(spark, tables_dir).agg(F.count_if(~F.col("valid")).alias("invalid_documents"))


def archive_day_windows(spark: SparkSession, tables_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Kept archive posts per label over 24-hour windows every hour, on each post's own time; the first are printed."""
    posts = _archive_posts(spark, tables_dir, keywords).where(F.col("post_ts").isNotNull())
    return printed(sliding_label_counts(posts, *DAILY, time_col="post_ts"), "archive-windows")


def archive_append(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Append all messages to an archive folder in two batches; read the folder back: ``raw``.

    The batches are the messages below the (approximate) median ``seq`` and
    the rest. Without ``folder`` a new folder under the shared checkpoint
    folder is used, so the result is exactly the messages appended here.
    """
    target = folder or fresh_path(spark, "archives", "json-lines")
    msgs = distinct_messages(read_messages(spark, tables_dir).select("seq", "raw"))
    median = msgs.agg(F.percentile_approx("seq", 0.5, 10_000)).first()[0]
    append_json_lines(msgs.where(F.col("seq") < F.lit(median)), target)
    append_json_lines(msgs.where(F.col("seq") >= F.lit(median)), target)
    return read_json_lines(spark, target).select("raw")


def capture_to_archive(spark: SparkSession, tables_dir: str, n: int = 1, folder: str | None = None) -> DataFrame:
    """Capture the first ``n`` messages by arrival into an indented archive folder: ``seq, doc``.

    Messages that are not valid JSON use up their place but are not written.
    The folder keeps earlier captures; by default it is the shared capture
    folder under the checkpoint folder.
    """
    target = folder or work_path(spark, "archives", "capture")
    first = first_n(read_messages(spark, tables_dir), n).select("seq", "arrival_ts", "raw")
    return append_indented(first, target)
