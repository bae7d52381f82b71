"""Receiver log replay against a whole-log reference, with tiny buckets too."""

from __future__ import annotations

import pytest

from moodtide.plans import receiver
from moodtide.plans import reference_sql as R
from tests.conftest import assert_same, duck, spark_rows


@pytest.mark.parametrize("bucket", [1 << 20, 7, 1])
@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_snapshots_match_reference(spark, request, scale, bucket):
    tables = request.getfixturevalue(scale)
    assert_same(receiver.receiver_snapshots(spark, tables, bucket_size=bucket), duck(tables), R.RECEIVER_SNAPSHOTS_SQL)


@pytest.mark.parametrize("bucket", [1 << 20, 5])
def test_audit_matches_reference(spark, medium, bucket):
    assert_same(receiver.receiver_protocol_audit(spark, medium, bucket_size=bucket), duck(medium), R.RECEIVER_PROTOCOL_AUDIT_SQL)


def test_audit_laws(spark, medium):
    rows = receiver.receiver_protocol_audit(spark, medium).collect()
    per = {}
    for r in rows:
        per.setdefault(r.receiver, {})[r.outcome] = r.requests
    for counts in per.values():
        assert len(counts) == 6
        assert counts["opened"] - counts["published"] in (0, 1)


def test_small_log(spark):
    # made-up request log for the test
    log = spark.createDataFrame(
        [
            ("a", 1, "/SendData", '{"sentiment":"x","count":1}'),   # closed: ignored
            ("a", 2, "/SetFlag", "val=True"),                       # form text: ignored
            ("a", 3, "/SetFlag", '{"val": true}'),                  # opens
            ("a", 4, "/SendData", "{'sentiment':'x','count':1}"),   # single quotes: unparsed
            ("a", 5, "/SendData", '{"sentiment":"p","count":2}'),   # buffered
            ("a", 6, "/SetFlag", '{"val": true}'),                  # already open: ignored
            ("a", 7, "/SendData", '[1]'),                           # buffered
            ("a", 8, "/SetFlag", '{"val": "false"}'),               # not a boolean: ignored
            ("a", 9, "/SetFlag", '{"val": false}'),                 # publishes 5, 7
            ("a", 10, "/SetFlag", '{"val": false}'),                # already closed: ignored
            ("a", 11, "/SetFlag", '{"val": true}'),                 # opens
            ("a", 12, "/SetFlag", '{"val": false}'),                # publishes empty
            ("a", 13, "/SetFlag", '{"val": true}'),                 # opens, never closes
            ("a", 14, "/SendData", '{"sentiment":"n","count":3}'),  # buffered, never published
        ],
        "receiver string, event_id bigint, path string, body string",
    )
    from moodtide.operators.receiver import published_entries, replay

    for bucket in (1 << 20, 2, 1):
        got = spark_rows(published_entries(replay(log, bucket)))
        want = [("a", 9, 0, '{"sentiment":"p","count":2}'), ("a", 9, 1, "[1]"), ("a", 12, None, None)]
        assert got == sorted(want, key=repr)


@pytest.mark.parametrize("bucket", [1 << 20, 3])
def test_current_document_matches_reference(spark, medium, bucket):
    df = receiver.receiver_current_document(spark, medium, bucket_size=bucket)
    assert_same(df, duck(medium), R.RECEIVER_CURRENT_DOCUMENT_SQL)


def test_current_document_is_newest(spark, medium):
    docs = receiver.receiver_current_document(spark, medium).collect()
    snaps = receiver.receiver_snapshots(spark, medium).collect()
    newest: dict = {}
    for s in snaps:
        newest[s.receiver] = max(newest.get(s.receiver, s.close_event_id), s.close_event_id)
    assert {d.receiver: d.close_event_id for d in docs} == newest
