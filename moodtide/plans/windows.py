"""Windowed jobs: sliding label counts, the current window, and page reports.

Windows slide on arrival time and are half-open, aligned to the epoch in
UTC: one hour every five minutes for the live page, 24 hours every hour for
the archive view.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.functions import report as RP
from moodtide.functions.text import DEFAULT_KEYWORDS
from moodtide.operators.counts import (
    DAILY,
    HOURLY,
    current_window_bounds,
    label_counts_with_total,
    rewindow_counts as rewindow,
    sliding_label_counts,
)
from moodtide.operators.reports import snapshot_document_of, with_report_columns
from moodtide.plans.feed import labelled_posts
from moodtide.sources.tables import read_lexicon, read_messages

_TIMED = ("seq", "arrival_ts", "sentiment")


def _timed_labels(spark: SparkSession, tables_dir: str, keywords: Sequence[str], messages: DataFrame | None = None) -> DataFrame:
    msgs = messages if messages is not None else read_messages(spark, tables_dir)
    return labelled_posts(msgs, read_lexicon(spark, tables_dir), keywords, columns=_TIMED)


def window_counts(
    spark: SparkSession, tables_dir: str, size_s: int, slide_s: int,
    keywords: Sequence[str] = DEFAULT_KEYWORDS, with_total: bool = False,
) -> DataFrame:
    """Kept posts per label over sliding windows on arrival time."""
    return sliding_label_counts(_timed_labels(spark, tables_dir, keywords), size_s, slide_s, with_total=with_total)


def sliding_counts_hour(spark: SparkSession, tables_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Kept posts per label over one-hour windows every five minutes: ``window_start, window_end, sentiment, count``."""
    return window_counts(spark, tables_dir, *HOURLY, keywords=keywords)


def sliding_counts_day(spark: SparkSession, tables_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Kept posts per label over 24-hour windows every hour."""
    return window_counts(spark, tables_dir, *DAILY, keywords=keywords)


def rewindow_counts(spark: SparkSession, tables_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """In how many recent hourly windows each label had each count: ``window_start, window_end, sentiment, n, count``."""
    return rewindow(sliding_counts_hour(spark, tables_dir, keywords), *HOURLY)


def rewindow_counts_day(spark: SparkSession, tables_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """The daily window counts windowed again over 24 hours every hour."""
    return rewindow(sliding_counts_day(spark, tables_dir, keywords), *DAILY)


def latest_arrival(spark: SparkSession, tables_dir: str) -> datetime | None:
    """The newest arrival time in the landed feed (a one-column scan)."""
    micros = read_messages(spark, tables_dir).agg(F.unix_micros(F.max("arrival_ts"))).first()[0]
    return None if micros is None else datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=micros)


def _current_window_with_total(
    spark: SparkSession, tables_dir: str, as_of: datetime | None, keywords: Sequence[str],
) -> DataFrame:
    """The latest completed hour as of ``as_of`` (default: the newest arrival).

    The window's time range is a plain predicate on ``arrival_ts``, so it is
    pushed into the Parquet scan and only that hour's row groups are read.
    """
    if as_of is None:
        as_of = latest_arrival(spark, tables_dir)
    if as_of is None:
        return spark.createDataFrame([], "window_end timestamp, sentiment string, count bigint, total bigint")
    start, end = current_window_bounds(as_of, *HOURLY)
    msgs = read_messages(spark, tables_dir).where((F.col("arrival_ts") >= F.lit(start)) & (F.col("arrival_ts") < F.lit(end)))
    counted = label_counts_with_total(_timed_labels(spark, tables_dir, keywords, msgs))
    return counted.select(F.lit(end).cast("timestamp").alias("window_end"), "sentiment", "count", "total")


def current_window(
    spark: SparkSession, tables_dir: str, as_of: datetime | None = None,
    keywords: Sequence[str] = DEFAULT_KEYWORDS,
) -> DataFrame:
    """Only the latest completed one-hour window as of ``as_of``: ``window_end, sentiment, count``.

    ``window_end`` is ``as_of`` floored to five minutes; older posts age out.
    Without ``as_of`` the newest arrival in the feed is used.
    """
    return _current_window_with_total(spark, tables_dir, as_of, keywords).drop("total")


def current_window_report(
    spark: SparkSession, tables_dir: str, as_of: datetime | None = None,
    keywords: Sequence[str] = DEFAULT_KEYWORDS,
) -> DataFrame:
    """The live page as of a time: the latest completed hour with emoji, colour, percentage and caption."""
    rows = with_report_columns(_current_window_with_total(spark, tables_dir, as_of, keywords))
    return rows.select("window_end", "sentiment", "count", "emoji", "color", "percent", "caption")


def _window_report(spark, tables_dir, size_s, slide_s, keywords) -> DataFrame:
    rows = with_report_columns(window_counts(spark, tables_dir, size_s, slide_s, keywords, with_total=True))
    return rows.select("window_start", "window_end", "sentiment", "count", "total", "emoji", "color", "percent", "caption")


def hourly_window_report(spark: SparkSession, tables_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Every hourly window as the page shows it, each window on its own."""
    return _window_report(spark, tables_dir, *HOURLY, keywords)


def daily_window_report(spark: SparkSession, tables_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Every daily window as the page shows it."""
    return _window_report(spark, tables_dir, *DAILY, keywords)


def overall_sentiment_report(spark: SparkSession, tables_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """The page over the whole feed: per label its count, emoji, colour, percentage and caption."""
    counted = label_counts_with_total(_timed_labels(spark, tables_dir, keywords))
    return with_report_columns(counted).select("sentiment", "count", "emoji", "color", "percent", "caption")


def count_payload(spark: SparkSession, tables_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Each hourly window count as the JSON message pushed to the receiver: ``window_end, sentiment, payload``."""
    counts = sliding_counts_hour(spark, tables_dir, keywords)
    return counts.select("window_end", "sentiment", RP.count_payload(F.col("sentiment"), F.col("count")).alias("payload"))


def snapshot_document(spark: SparkSession, tables_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Each hourly window's counts as one ``var data = [...];`` document: ``window_end, document``."""
    return snapshot_document_of(sliding_counts_hour(spark, tables_dir, keywords), ["window_end"])
