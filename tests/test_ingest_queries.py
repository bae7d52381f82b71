"""Ingest jobs: scans, quarantine, encoding, capture and the topic."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from moodtide.functions.messages import is_json_text
from moodtide.plans import ingest
from moodtide.plans import reference_sql as R
from tests import brute
from tests.conftest import assert_same, duck

CASES = [
    (ingest.json_lines_scan, R.JSON_LINES_SCAN_SQL),
    (ingest.quarantine_malformed, R.QUARANTINE_MALFORMED_SQL),
    (ingest.capture_first_n, R.CAPTURE_FIRST_N_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_matches_reference(spark, request, scale, job, sql):
    tables = request.getfixturevalue(scale)
    assert_same(job(spark, tables), duck(tables), sql)


def test_capture_one(spark, medium):
    rows = ingest.capture_first_n(spark, medium, n=1).collect()
    assert len(rows) == 1


def _topic_rows(tables):
    return pq.read_table(f"{tables}/topic_records.parquet").to_pylist()


def _decode(value):
    if value is None:
        return None
    try:
        return value.decode("utf-8")
    except UnicodeDecodeError:
        return None


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_topic_subscribe_and_decode(spark, request, scale):
    tables = request.getfixturevalue(scale)
    want_sub, want_dec = set(), set()
    for r in _topic_rows(tables):
        raw = _decode(r["value"])
        if r["topic"] != "tweets2" or raw is None:
            continue
        want_sub.add((r["partition"], r["offset"], raw))
        k = brute.kind(raw)
        v = brute.parse(raw)
        text = brute.text_of(v.get("text")) if k == "record" else None
        ident = brute.id_of(v.get("id")) if k == "record" else None
        want_dec.add((r["partition"], r["offset"], k, ident, text))
    got_sub = {(r.partition, r.offset, r.raw) for r in ingest.topic_subscribe(spark, tables).collect()}
    got_dec = {tuple(r) for r in ingest.json_decode(spark, tables).collect()}
    assert got_sub == want_sub
    assert got_dec == want_dec


def test_json_encode_laws(spark, medium):
    rows = ingest.json_encode(spark, medium).collect()
    scan = {r.seq: r for r in ingest.json_lines_scan(spark, medium).collect()}
    assert rows
    for r in rows:
        assert r.json.isascii()
        parsed = json.loads(r.json)
        assert list(parsed) == ["id", "text", "screen_name"]
        s = scan[r.seq]
        assert (parsed["id"], parsed["text"], parsed["screen_name"]) == (s.id, s.text, s.screen_name)
