"""The live run from feed to page, stopped and restarted."""

from __future__ import annotations

import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from moodtide.plans import ingest, page, streams, windows
from moodtide.sinks.batches import BatchLog
from moodtide.streaming import jobs
from tests.conftest import duck, spark_rows

COLUMNS = ["window_end", "sentiment", "count", "emoji", "color", "percent", "caption"]


def closed_report(spark, tables):
    limit = duck(tables).execute("SELECT epoch_us(max(arrival_ts)) FROM messages").fetchone()[0] - 7 * 3600 * 1_000_000
    return spark_rows(windows.hourly_window_report(spark, tables).where(F.unix_micros("window_end") <= limit).select(*COLUMNS))


def test_set_aside_records_are_stored_and_counted(spark, medium, tmp_path):
    streams.topic_window_sentiment(spark, medium, folder=str(tmp_path))
    log = BatchLog(spark, f"{tmp_path}/set-aside", jobs.SET_ASIDE_RECORDS)
    want = {r.reason: r["count"] for r in ingest.topic_set_aside_counts(spark, medium).collect()}
    want["malformed"] = ingest.json_decode(spark, medium).where("kind = 'malformed'").count()
    assert log.counts() == want and log.read().count() == sum(want.values())


@pytest.mark.parametrize("copies", [1, 2])
def test_malformed_messages_are_set_aside_once(spark, tmp_path, copies):
    rows = [(1, "{}"), (2, "oops"), (3, '{"a":1'), (4, "5")] * copies  # made up for the test
    made = spark.createDataFrame(rows, "seq long, raw string").select("seq", F.timestamp_seconds(F.lit(0)).alias("arrival_ts"), "raw")
    made.repartition(2).write.parquet(f"{tmp_path}/land")
    log = BatchLog(spark, f"{tmp_path}/aside", jobs.MALFORMED_MESSAGES)
    found = jobs.malformed_messages(jobs.landing_stream(spark, f"{tmp_path}/land", max_files_per_trigger=1))
    jobs.set_aside_query(found, log, f"{tmp_path}/ck", {"availableNow": True}).awaitTermination()
    assert log.counts() == {"malformed": 2} and {r.raw for r in log.read().collect()} == {"oops", '{"a":1'}
