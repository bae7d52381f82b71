"""Alerts and shared posts over made-up messages, with answers worked out by hand."""

from __future__ import annotations

import datetime
import json

from moodtide.plans import trends

LEXICON = [("good", 1.0, "word"), ("bad", -1.0, "word")]


def tables(spark, folder, messages):
    """Write ``(hours after the start, message)`` rows and a small lexicon."""
    start = datetime.datetime(2026, 3, 2, tzinfo=datetime.timezone.utc)
    rows = [(seq, start + datetime.timedelta(hours=hour), json.dumps(body)) for seq, (hour, body) in enumerate(messages)]
    spark.createDataFrame(rows + rows[-1:], "seq long, arrival_ts timestamp, raw string").write.parquet(f"{folder}/messages.parquet")
    spark.createDataFrame(LEXICON, "term string, weight double, kind string").write.parquet(f"{folder}/lexicon.parquet")
    return str(folder)


def test_alert_needs_more_than_the_usual_count(spark, tmp_path):
    post = {"text": "change"}
    usual = [(24 * day + 5, post) for day in range(7)]
    loud = [(24 * 7 + 5.5, post)] * 5  # one a day is usual: more than 1 + 3 raises an alert
    enough = [(24 * 7 + 6, post)] * 3  # no history: exactly 0 + 3 raises none
    early = [(30, post)] * 9
    folder = tables(spark, tmp_path, [(0, "note"), *usual, *loud, *enough, *early])
    rows = trends.sentiment_alerts(spark, folder).selectExpr("unix_seconds(hour_start) / 3600 % 24 AS hour", "sentiment", "count", "expected").collect()
    assert [tuple(r) for r in rows] == [(5.0, "neutral", 5, 1.0)]
    assert trends.sentiment_alerts(spark, folder, factor=4.0).count() == 0


def test_shared_posts_count_each_sharer_once(spark, tmp_path):
    share = lambda id_, of: (0, {"id": id_, "retweeted_status": {"id": of}})
    posts = [(0, {"id": 1, "text": "good change"}), (0, {"id": 1, "text": "bad change"}), (0, {"id": 2, "text": "good swamp"}), (0, {"id": 3, "text": "no word"}), (0, {"id": 4, "text": "drain"})]
    shares = [share(10, 1), share(10, 1), share(11, 1), share(12, 2), share(13, 2), share(14, 3), share(4, 4), share(15, "4")]
    folder = tables(spark, tmp_path, posts + shares)
    rows = [tuple(r) for r in trends.top_shared_posts(spark, folder).orderBy("sentiment", "place").collect()]
    assert rows == [("positive", 1, 1, "good change", 2), ("positive", 2, 2, "good swamp", 2)]
    assert trends.top_shared_posts(spark, folder, k=1).count() == 1


def test_keyword_candidates_are_commoner_in_kept_posts(spark, tmp_path):
    post = lambda text, *tags: (0, {"text": text, "entities": {"hashtags": [{"text": t} if isinstance(t, str) else t for t in tags]}})
    folder = tables(spark, tmp_path, [
        post("change", "Vote", "vote", "", "MAGA2026"), post("swamp", "vote", "news", 5, {"text": 7}, {"text": None}), post("hello", "News"), post("hi", "news", "cats"),
        post("again", "news"), (0, {"text": "drain", "entities": {"hashtags": "vote"}}), (0, {"text": "x"}), (0, {"text": None, "entities": {"hashtags": [{"text": "vote"}]}}),
    ])
    rows = {r.hashtag: (r.posts, r.tracked, round(r.lift, 9)) for r in trends.keyword_candidates(spark, folder).collect()}
    # 3 of 7 posts with text are kept.
    assert rows == {"VOTE": (2, 2, round(7 / 3, 9)), "NEWS": (4, 1, round(7 / 12, 9))}
    assert trends.keyword_candidates(spark, folder, []).isEmpty()
