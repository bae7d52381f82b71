"""Publishing window counts: once per window, and to any store."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from moodtide.sinks.batches import BatchLog
from moodtide.sinks.publish import FolderTransport, SnapshotPublisher, WindowRequests, committed_counts, in_turn, push_rows, received_rows


def _counts(spark, *rows):
    made = spark.createDataFrame(list(rows), "hour int, sentiment string, count long")
    return made.select(F.timestamp_seconds(F.col("hour") * 3600).alias("window_end"), "sentiment", "count")


def test_window_is_committed_once(spark, tmp_path):
    publish = SnapshotPublisher(str(tmp_path / "published"))
    publish(_counts(spark, (1, "positive", 3), (1, "negative", 2)), 0)
    publish(_counts(spark, (1, "positive", 3), (1, "negative", 2), (2, "neutral", 1)), 7)
    got = committed_counts(spark, publish.folder)
    assert sorted((r["sentiment"], r["count"]) for r in got.collect()) == [("negative", 2), ("neutral", 1), ("positive", 3)]


def test_batch_without_new_windows_writes_nothing(spark, tmp_path):
    publish = SnapshotPublisher(str(tmp_path / "published"))
    publish(_counts(spark), 0)
    assert not (tmp_path / "published").exists()
    publish(_counts(spark, (1, "positive", 3)), 1)
    publish(_counts(spark, (1, "positive", 3)), 2)
    assert [p.name for p in (tmp_path / "published" / "batches").iterdir()] == ["batch_id=1"]


def test_pushes_reach_a_folder_named_by_uri(spark, tmp_path):
    folder = (tmp_path / "received").as_uri()
    counts = _counts(spark, (1, "positive", 3), (2, "neutral", 1))
    for _ in range(2):
        push_rows(counts, FolderTransport(folder))
    assert sorted((r["sentiment"], r["count"]) for r in received_rows(spark, folder).collect()) == [("neutral", 1), ("positive", 3)]


def test_each_window_is_requested_once_and_in_order(spark, tmp_path):
    requests = WindowRequests(spark, str(tmp_path))
    publish = in_turn(requests)
    publish(_counts(spark), 0)
    assert requests.current_document() is None
    for _ in range(2):  # a batch that is tried again
        publish(_counts(spark, (2, "neutral", 1), (1, "positive", 3), (1, "negative", 2)), 1)
    assert requests.current_document() == 'var data = [{"sentiment":"neutral","count":1}];'
    publish(_counts(spark, (3, "neutral", 4)), 2)
    assert requests.current_document() == 'var data = [{"sentiment":"neutral","count":4}];'
    log = requests.log.read().orderBy("event_id").collect()
    begin, end = ("/SetFlag", '{"val": true}'), ("/SetFlag", '{"val": false}')
    row = lambda label, n: ("/SendData", f'{{"sentiment":"{label}","count":{n}}}')
    first = [begin, *sorted([row("positive", 3), row("negative", 2)]), end]
    got = [(r.path, r.body) for r in log]
    assert [got[0], *sorted(got[1:3]), *got[3:]] == [*first, begin, row("neutral", 1), end, begin, row("neutral", 4), end]
    assert requests.log.counts() == {"windows": 3}


def test_a_batch_is_stored_whole_or_not_at_all(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "id long")
    log.append(0, spark.range(3), rows=3)
    log.append(0, spark.range(5), rows=5)
    with pytest.raises(Exception):
        log.append(1, spark.range(3).select(F.raise_error(F.lit("lost")).cast("long").alias("id")), rows=3)
    assert log.read().count() == 3 and log.counts() == {"rows": 3}
    for n in range(1, 121):
        log.files.make_folder(f"{log.batches}/{n:020d}")
        log.files.write_text(f"{log.batches}/{n:020d}/_counts.json", '{"rows": 1, "late": 2}')
    assert log.counts() == {"rows": 123, "late": 240}
