"""The store of tracked posts over several runs, with messages made up for the test."""

from __future__ import annotations

import datetime
import json
from collections import defaultdict

from pyspark.sql import functions as F

from moodtide.operators.post_store import PLACE, PostStore
from moodtide.plans import archive, ingest, posts, tracked
from moodtide.sources.tables import read_lexicon, read_messages
from tests.conftest import spark_rows


def post(id, text, **members):
    return json.dumps({"id": id, "text": text, **members})


def test_runs_add_and_take_back_posts(spark, tmp_path, small):
    store, lexicon = PostStore(spark, str(tmp_path / "store")), read_lexicon(spark, small)
    ms = "1772409600000"

    def run(*messages):
        rows = [((0, None, None, seq), raw) for seq, raw in messages]
        tracked.take_in(store, spark.createDataFrame(rows, f"place {PLACE}, raw string"), lexicon)
        return {r.post_id: (r.text, r.copies, r.posted_at and r.posted_at.isoformat()) for r in store.posts().collect()}

    at = datetime.datetime.fromtimestamp(int(ms) / 1000).isoformat()
    first = [(10, post(1, "change", timestamp_ms=ms)), (11, post(2, "drain")), (11, post(2, "drain")), (12, post(3, "no keyword")), (13, post(None, "change"))]
    assert run(*first) == {1: ("change", 1, at), 2: ("drain", 1, None)}
    assert run(*first) == {1: ("change", 1, at), 2: ("drain", 1, None)}
    # An earlier message that arrives late gives the text; a copy at a new place counts.
    assert run((5, post(1, "change, earlier")), (20, post(2, "drain"))) == {1: ("change, earlier", 2, None), 2: ("drain", 2, None)}
    notice = lambda id: json.dumps({"delete": {"status": {"id": id}}})
    assert run((30, notice(2)), (31, notice(4)), (32, notice("1")), (33, '{"delete":null}')) == {1: ("change, earlier", 2, None)}
    # Neither a deleted post nor one deleted before it was received comes back; what refers to it stays.
    assert set(run((11, post(2, "drain")), (40, post(4, "swamp")), (41, post(5, "swamp", in_reply_to_status_id=2, retweeted_status={"id": 2})))) == {1, 5}
    assert run() == run((41, post(5, "swamp")))
    texts = [r.text for r in spark.read.parquet(f"{tmp_path}/store/slot=0/posts", f"{tmp_path}/store/slot=1/posts").collect()]
    assert "drain" not in texts


def test_store_of_all_sources(spark, small, tmp_path):
    """Against the jobs that read each source, put together by hand."""
    messages = [((0, "", 0, r.seq), r.raw) for r in read_messages(spark, small).distinct().collect()]
    messages += [((1, "", r.partition, r.offset), r.raw) for r in ingest.topic_subscribe(spark, small).collect()]
    messages += [((2, r.file_name, 0, r.doc_index), r.doc) for r in archive.pretty_archive_scan(spark, small).where("valid").collect()]
    kept, deleted = defaultdict(list), set()
    words = ("TRUMP", "MAGA", "DICTATOR", "IMPEACH", "SWAMP", "DRAIN", "CHANGE")
    for place, raw in messages:
        try:
            m = json.loads(raw)
        except ValueError:
            continue
        if isinstance(m, dict) and "delete" in m:
            status = m["delete"].get("status") if isinstance(m["delete"], dict) else None
            if isinstance(status, dict) and type(status.get("id")) is int:
                deleted.add(status["id"])
        elif isinstance(m, dict) and type(m.get("id")) is int and isinstance(m.get("text"), str) and any(w in m["text"].upper() for w in words):
            kept[m["id"]].append((place, m["text"]))
    want = sorted((i, min(found)[1], len(found)) for i, found in kept.items() if i not in deleted)
    folder = str(tmp_path / "store")
    first = tracked.tracked_post_store(spark, small, folder)
    got = sorted((r.post_id, r.text, r.copies) for r in first.collect())
    assert got == want and len(want) > 100 and deleted & set(kept)
    before = spark_rows(first)
    assert spark_rows(tracked.tracked_post_store(spark, small, folder)) == before
    labels = {r.text: r.sentiment for r in posts.score_posts(spark, small).collect()}
    assert all(labels.get(r.text, r.sentiment) == r.sentiment for r in PostStore(spark, folder).posts().where(F.col("text").isNotNull()).collect())
