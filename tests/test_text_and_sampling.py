"""Cleaners, the Python scorer and sampling, checked by examples and laws."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from moodtide.functions.scoring import Lexicon
from moodtide.functions.text import ascii_sanitize, mentions_any, strip_markup
from moodtide.operators.scoring import score_text, score_with_function
from moodtide.plans import posts, sampling
from tests.conftest import duck

FIXTURE_LEXICON = Lexicon({"good": 60, "great": 90, "bad": -60, "awful": -100}, {"very": 150})

TEXT_CASES = [
    ("Trump is great", True, 0.9, "positive"),
    ("#maga is very good", True, 0.9, "positive"),
    ("impeachment is not good", True, -0.3, "negative"),
    ("the swamp isn't bad", True, 0.3, "positive"),
    ("change is not very good", True, -0.45, "negative"),
    ("change? no. good", True, 0.6, "positive"),
    ("dictator is very awful", True, -1.0, "negative"),
    ("the exchange is here", True, 0.0, "neutral"),
    ("a magazine is good and bad", True, 0.0, "neutral"),
    ("change is goéod", True, 0.0, "neutral"),
    ("drain\U0001F604\U0001F604awful", True, -1.0, "negative"),
    ("TRéUMP is good", False, 0.6, "positive"),
    ("lunch is great", False, 0.9, "positive"),
    ("ſwamp", True, 0.0, "neutral"),
    ("draın", True, 0.0, "neutral"),
    ("", False, 0.0, "neutral"),
]


def test_scoring_examples(spark):
    df = spark.createDataFrame([(t,) for t, *_ in TEXT_CASES], "text string")
    rows = score_text(df.withColumn("kept", mentions_any(F.col("text"))), FIXTURE_LEXICON).collect()
    by_text = {r.text: r for r in rows}
    for text, kept, pol, label in TEXT_CASES:
        r = by_text[text]
        assert r.kept == kept, text
        assert math.isclose(r.polarity, pol, abs_tol=1e-12), text
        assert r.sentiment == label, text


def test_null_text_scores_null(spark):
    r = score_text(spark.createDataFrame([(None,)], "text string"), FIXTURE_LEXICON).first()
    assert r.polarity is None and r.sentiment is None


STRIP_CASES = [
    ("RT @some_one: #MAGA https://example.org/a?b=1 now!", "RT one MAGA now"),
    ("isn't  café\tgood", "isn t caf good"),
    ("@a !!!", ""),
]


def test_strip_markup_examples_and_idempotence(spark):
    df = spark.createDataFrame([(a,) for a, _ in STRIP_CASES], "t string")
    once = df.select("t", strip_markup(F.col("t")).alias("s"))
    twice = once.select("t", "s", strip_markup(F.col("s")).alias("s2")).collect()
    for r, (_, want) in zip(sorted(twice, key=lambda r: r.t), sorted(STRIP_CASES)):
        assert r.s == want and r.s2 == want


def _py_strip(text):
    # the cleaner as a plain regular expression over the same alternatives
    s = re.sub(r"@[A-Za-z0-9]+|[^0-9A-Za-z \t]|[A-Za-z0-9_]+://\S+", " ", text)
    return " ".join(s.split())


def test_strip_markup_matches_python_on_feed(spark, medium):
    for r in posts.strip_markup(spark, medium).collect():
        assert r.stripped == _py_strip(r.text)


def test_ascii_sanitize_laws(spark, medium):
    rows = posts.ascii_sanitize(spark, medium).withColumn("again", ascii_sanitize(F.col("clean_text"))).collect()
    for r in rows:
        assert r.clean_text.isascii() and r.again == r.clean_text
        if r.text.isascii():
            assert r.clean_text == r.text


def test_python_scorer(spark, medium):
    rows = posts.python_scorer(spark, medium).collect()
    kept = {r.seq: r.text for r in posts.keyword_filter(spark, medium).collect()}
    assert {r.seq for r in rows} == set(kept)
    for r in rows:
        clean = re.sub(r"[^\x00-\x7F]+", " ", kept[r.seq])
        want = float(clean.count("!") - clean.count("?"))
        assert r.polarity == want
        assert r.sentiment == ("positive" if want > 0 else "neutral" if want == 0 else "negative")


def test_python_scorer_failures_give_null(spark):
    def bad(text):
        if "x" in text:
            raise ValueError("boom")
        if "n" in text:
            return float("nan")
        return "not a number"

    df = spark.createDataFrame([("x",), ("n",), ("s",)], "text string")
    rows = score_with_function(df, bad).collect()
    assert all(r.polarity is None and r.sentiment is None for r in rows)


def test_feed_sample_bounds_and_repeatability(spark, medium):
    n = duck(medium).execute("SELECT count(DISTINCT seq) FROM messages").fetchone()[0]
    f = 0.1
    a = sampling.feed_sample(spark, medium, fraction=f, seed=7).collect()
    b = sampling.feed_sample(spark, medium, fraction=f, seed=7).collect()
    seqs = [r.seq for r in a]
    assert len(seqs) == len(set(seqs))
    assert abs(len(seqs) - f * n) <= 4 * math.sqrt(n * f * (1 - f)) + 1
    assert sorted(a) == sorted(b)


def test_sampled_shares_close_to_exact(spark, medium):
    exact = {r.sentiment: r["count"] for r in posts.sentiment_counts(spark, medium).collect()}
    total = sum(exact.values())
    rows = sampling.sampled_sentiment_shares(spark, medium, fraction=0.5).collect()
    m = sum(r.sampled for r in rows)
    assert math.isclose(sum(r.share for r in rows), 1.0)
    for r in rows:
        s = exact[r.sentiment] / total
        assert abs(r.share - s) <= 4 * math.sqrt(s * (1 - s) / m) + 1 / m
    assert {r.sentiment for r in rows} >= {k for k, v in exact.items() if v / total > 0.05}
