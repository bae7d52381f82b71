"""Streaming and publication jobs: results, restarts and exactly-once landing."""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from moodtide.functions.scoring import Lexicon
from moodtide.operators.counts import HOURLY, sliding_label_counts
from moodtide.plans import feed, ingest, posts, streams
from moodtide.plans import reference_sql as R
from moodtide.sinks.publish import SnapshotPublisher, committed_counts
from moodtide.sources.tables import read_lexicon
from moodtide.sources.topic import records_stream
from moodtide.streaming import jobs
from tests.conftest import assert_same, duck, spark_rows

CASES = [
    (streams.feed_ingest, R.FEED_INGEST_SQL),
    (streams.stream_archive_sink, R.STREAM_ARCHIVE_SINK_SQL),
    (streams.landing_window_sentiment, R.LANDING_WINDOW_SENTIMENT_SQL),
    (streams.stream_running_counts, R.STREAM_RUNNING_COUNTS_SQL),
    (streams.snapshot_publish, R.SNAPSHOT_PUBLISH_SQL),
    (streams.push_counts, R.PUSH_COUNTS_SQL),
    (streams.slide_event_order, R.SLIDE_EVENT_ORDER_SQL),
    (streams.stream_late_rows, R.STREAM_LATE_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, medium, job, sql):
    assert_same(job(spark, medium), duck(medium), sql)


def _closed_topic_windows(spark, tables, delay_h=7):
    msgs = ingest.topic_subscribe(spark, tables)
    labelled = feed.labelled_posts(msgs.withColumn("seq", F.monotonically_increasing_id()), read_lexicon(spark, tables),
                                   columns=("seq", "arrival_ts", "sentiment"))
    limit = msgs.agg(F.max("arrival_ts")).first()[0]
    counts = sliding_label_counts(labelled, *HOURLY)
    return counts.where(F.unix_micros("window_end") <= F.lit(int(limit.timestamp() * 1_000_000) - delay_h * 3_600_000_000))


def test_topic_windows_equal_batch(spark, medium):
    got = spark_rows(streams.topic_window_sentiment(spark, medium))
    assert got == spark_rows(_closed_topic_windows(spark, medium))


def test_topic_landing_equals_subscribe(spark, medium):
    assert spark_rows(streams.topic_landing_table(spark, medium)) == spark_rows(ingest.topic_subscribe(spark, medium))


def _split_into_files(table_path, folder, parts, order):
    # replays one stored table as several landed files, in order
    t = pq.read_table(table_path).sort_by(order)
    os.makedirs(folder, exist_ok=True)
    step = -(-t.num_rows // parts)
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))


def _run_one_batch_then_stop(query_factory):
    q = query_factory({"processingTime": "1 second"})
    deadline = time.time() + 120
    while time.time() < deadline and not any(p["numInputRows"] > 0 for p in q.recentProgress):
        time.sleep(0.5)
    q.stop()


def test_topic_window_restart_equals_one_run(spark, medium, tmp_path):
    land = str(tmp_path / "land")
    _split_into_files(f"{medium}/topic_records.parquet", land, 6, [("timestamp", "ascending")])
    lex = read_lexicon(spark, medium)
    out, ckpt = str(tmp_path / "pub"), str(tmp_path / "ckpt")

    def factory(trigger):
        src = records_stream(spark, land, max_files_per_trigger=1)
        return jobs.topic_window_query(src, lex, SnapshotPublisher(out), ckpt, trigger=trigger)

    _run_one_batch_then_stop(factory)
    _run_one_batch_then_stop(factory)
    factory({"availableNow": True}).awaitTermination()
    got = committed_counts(spark, out).select("window_start", "window_end", "sentiment", "count")
    assert spark_rows(got) == spark_rows(_closed_topic_windows(spark, medium))


def test_feed_ingest_restart_exactly_once(spark, medium, tmp_path):
    land = str(tmp_path / "land")
    _split_into_files(f"{medium}/messages.parquet", land, 5, [("seq", "ascending")])
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def factory(trigger):
        src = jobs.landing_stream(spark, land, max_files_per_trigger=1)
        return jobs.feed_ingest_query(src, out, ckpt, trigger=trigger)

    _run_one_batch_then_stop(factory)
    factory({"availableNow": True}).awaitTermination()
    got = spark.read.parquet(out)
    assert got.count() == got.select("seq").distinct().count() == duck(medium).execute(
        "SELECT count(DISTINCT seq) FROM messages").fetchone()[0]


def test_files_read_out_of_order_lose_nothing(spark, tmp_path):
    # made-up landing files: the later ones hold much smaller sequence numbers, and a copy
    land = str(tmp_path / "land")
    for seqs in ([9_000_000], [5_000_000, 9_000_000], [1, 2], [2, 3]):
        rows = spark.createDataFrame([(s, "{}") for s in seqs], "seq long, raw string")
        rows.select("seq", F.timestamp_seconds(F.lit(0)).alias("arrival_ts"), "raw").coalesce(1).write.mode("append").parquet(land)
        time.sleep(0.01)
    source = jobs.landing_stream(spark, land, max_files_per_trigger=1)
    jobs.feed_ingest_query(source, str(tmp_path / "out"), str(tmp_path / "ck"), trigger={"availableNow": True}).awaitTermination()
    assert sorted(r.seq for r in spark.read.parquet(str(tmp_path / "out")).collect()) == [1, 2, 3, 5_000_000, 9_000_000]


@pytest.mark.parametrize("delay", ["10 minutes", "7 minutes 30 seconds"])
def test_late_posts_count_in_every_open_window(spark, tmp_path, delay):
    """Landing files made up for the test, one per micro-batch: a post is only missing from windows that had closed."""
    land, delay_s = str(tmp_path / "land"), 600 if delay == "10 minutes" else 450
    minutes = [[0, 64], [49, 20, 200], [150, 199], [141], [500], [30]]  # of the posts' arrival
    copies, newest, want = {}, [0], {}
    for seq, batch in enumerate(minutes):
        rows = [(10 * seq + k, m * 60, '{"text":"change is good"}') for k, m in enumerate(batch)] + [(10 * seq + 9, max(batch) * 60, "not kept")]
        rows += [copies[seq - 1]] if seq else []  # the first post of the last file, delivered again
        copies[seq] = rows[0]
        made = spark.createDataFrame(rows, "seq long, s long, raw string").select("seq", F.timestamp_seconds("s").alias("arrival_ts"), "raw")
        made.coalesce(1).write.mode("append").parquet(land)
        time.sleep(0.01)
        closed = newest[max(0, seq - 1)] - delay_s  # windows that end by then were published with the file before
        for m in batch:
            for end in range(m * 60 // 300 * 300 + 300, m * 60 // 300 * 300 + 3601, 300):
                want[end] = want.get(end, 0) + (end > closed)
        newest.append(max(newest[-1], max(batch) * 60))
    source = jobs.landing_stream(spark, land, max_files_per_trigger=1)
    publish = SnapshotPublisher(str(tmp_path / "published"))
    jobs.landing_window_query(source, Lexicon({"good": 60}), publish, str(tmp_path / "ck"), delay=delay, trigger={"availableNow": True}).awaitTermination()
    got = {int(r.window_end.timestamp()): r["count"] for r in committed_counts(spark, publish.folder).collect()}
    assert got == {end: n for end, n in want.items() if n and end <= newest[-1] - delay_s}


def test_window_counts_merge_equals_batch(spark, medium, tmp_path):
    from moodtide.operators.merge import WindowCountsTable
    from moodtide.plans.merge import window_counts_merge
    from moodtide.plans.windows import sliding_counts_hour

    folder = str(tmp_path / "counts")
    got = window_counts_merge(spark, medium, increments=4, folder=folder)
    assert_same(got, duck(medium), R.SLIDING_COUNTS_HOUR_SQL)
    table = WindowCountsTable(spark, folder)
    before = spark_rows(table.counts())
    # re-merging every increment, and an overlapping one, changes nothing
    from moodtide.sources.tables import read_messages

    lex = read_lexicon(spark, medium)
    assert not table.merge(read_messages(spark, medium), "run-0000", lex)
    table.merge(read_messages(spark, medium).where("seq % 2 = 0"), "replayed-evens", lex)
    assert spark_rows(table.counts()) == before == spark_rows(sliding_counts_hour(spark, medium))


def test_merged_windows_are_counted_from_stored_posts(spark, small, tmp_path):
    from moodtide.operators.counts import HOURLY, sliding_label_counts
    from moodtide.plans.merge import window_counts_merge

    counts = window_counts_merge(spark, small, increments=2, folder=str(tmp_path))
    posts = spark.read.parquet(str(tmp_path / "seen"))
    assert spark_rows(sliding_label_counts(posts, *HOURLY)) == spark_rows(counts) != []


STREAMED = [
    streams.feed_ingest,
    streams.stream_archive_sink,
    streams.stream_running_counts,
    streams.topic_landing_table,
    ingest.topic_subscribe,
]


@pytest.mark.parametrize("job", STREAMED, ids=lambda j: j.__name__)
def test_tables_stored_as_folders(spark, small, tmp_path, job):
    for name, order in (("messages", "seq"), ("topic_records", "offset")):
        _split_into_files(f"{small}/{name}.parquet", str(tmp_path / f"{name}.parquet"), 3, [(order, "ascending")])
    os.symlink(f"{small}/lexicon.parquet", tmp_path / "lexicon.parquet")
    got = job(spark, str(tmp_path))
    assert spark_rows(got) == spark_rows(job(spark, small)) != []
