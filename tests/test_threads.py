"""Discussions, with chains and loops made up for the test."""

from __future__ import annotations

import json
import random
from collections import Counter

import pytest

from moodtide.operators.components import components
from moodtide.plans import threads
from moodtide.sinks.tables import Scratch
from tests.conftest import duck


def smallest_reachable(links):
    """Merge sets of ids link by link."""
    group = {}
    for a, b in links:
        if a is None or b is None:
            continue
        both = group.get(a, {a}) | group.get(b, {b})
        for x in both:
            group[x] = both
    return {x: min(g) for x, g in group.items()}


def test_components_of_chains_loops_and_stars(spark):
    pick = random.Random(5)
    chain = list(range(1000, 1400))
    mixed = pick.sample(range(2000, 2300), 300)
    links = [*zip(chain, chain[1:]), *zip(mixed, mixed[1:]), (1, 2), (2, 3), (3, 1), (4, 4), (5, None), (None, None), (1, 2)]
    links += [(k, 9000) for k in range(3000, 3300)] + [(pick.randint(5000, 5400), pick.randint(5000, 5400)) for _ in range(300)]
    with Scratch(spark, "test") as scratch:
        found = components(spark.createDataFrame(links, "a long, b long"), scratch).collect()
    assert len({r.node for r in found}) == len(found)
    assert {r.node: r.root for r in found} == {n: r for n, r in smallest_reachable(links).items() if n != r}


def test_no_links(spark):
    with Scratch(spark, "test") as scratch:
        assert components(spark.createDataFrame([], "a long, b long"), scratch).isEmpty()


@pytest.fixture
def feed(spark, tmp_path):
    def write(posts, lexicon=(("good", 50, "word"), ("bad", -50, "word"))):
        rows = [(seq, json.dumps(p) if isinstance(p, dict) else p) for seq, p in posts]
        spark.createDataFrame(rows, "seq long, raw string").selectExpr("seq", "timestamp'2026-03-02' AS arrival_ts", "raw").write.parquet(f"{tmp_path}/messages.parquet")
        spark.createDataFrame(lexicon, "term string, weight int, kind string").write.parquet(f"{tmp_path}/lexicon.parquet")
        return str(tmp_path)

    return write


def test_whole_discussions_are_counted(spark, feed):
    post = lambda id, text, answers=None: {"id": id, "text": text, "in_reply_to_status_id": answers}
    folder = feed([
        (1, post(50, "good change")), (2, post(60, "bad idea", 50)), (3, post(70, "so so", 60)), (4, post(40, None, 70)),  # one thread, named by its last answer
        (5, post(80, "good", 7)), (6, post(90, "bad", 7)), (7, post(95, "swamp", 90)),  # 7 was never received
        (8, post(100, "good")), (9, post(101, "bad", 100)),  # no keyword
        (10, post(200, "change", 201)), (11, post(201, "good", 200)), (12, post(300, "drain", 300)),  # a loop, and an answer to itself
        (13, post(50, "bad bad")), (13, post(50, "bad bad")),  # received again: the first counts
        (14, {"delete": {"status": {"id": 50}}, "id": 400, "text": "change"}), (15, post(500, "change", "50")), (16, post(None, "change", 50)), (17, "junk"),
    ])
    found = {(r.thread_id, r.sentiment): r["count"] for r in threads.thread_sentiment(spark, folder).collect()}
    assert found == {
        (40, "positive"): 1, (40, "negative"): 1, (40, "neutral"): 1, (7, "positive"): 1, (7, "negative"): 1, (7, "neutral"): 1,
        (200, "neutral"): 1, (200, "positive"): 1, (300, "neutral"): 1, (500, "neutral"): 1,
    }


def test_threads_of_the_feed(spark, small):
    """Against a walk over all answers of the stored feed, with the labels of score_posts."""
    from moodtide.plans.posts import score_posts

    label = {r.seq: (r.text, r.sentiment) for r in score_posts(spark, small).collect()}
    posts = {}
    for seq, raw in sorted(set(duck(small).execute("SELECT seq, raw FROM messages").fetchall())):
        try:
            m = json.loads(raw)
        except ValueError:
            continue
        if isinstance(m, dict) and "delete" not in m and type(m.get("id")) is int:
            posts.setdefault(m["id"], (seq, m.get("in_reply_to_status_id")))
    links = [(i, a if type(a) is int else None) for i, (_, a) in posts.items()]
    roots = smallest_reachable(links)
    thread = {i: roots.get(i, i) for i in posts}
    words = ("TRUMP", "MAGA", "DICTATOR", "IMPEACH", "SWAMP", "DRAIN", "CHANGE")
    tracked = {thread[i] for i, (seq, _) in posts.items() if seq in label and any(w in label[seq][0].upper() for w in words)}
    want = Counter((thread[i], label[seq][1]) for i, (seq, _) in posts.items() if seq in label and thread[i] in tracked)
    assert {(r.thread_id, r.sentiment): r["count"] for r in threads.thread_sentiment(spark, small).collect()} == dict(want)
