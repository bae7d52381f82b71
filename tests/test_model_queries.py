"""Ratings against the lexicon, and the learned model's held-out quality."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression

from moodtide.operators import model as ML
from moodtide.plans import model, posts
from moodtide.plans import reference_sql as R
from tests.conftest import assert_same, data_dir, duck


def test_scorer_agreement_matches_reference(spark, medium):
    assert_same(model.scorer_agreement(spark, medium), duck(medium), R.SCORER_AGREEMENT_SQL)


def test_held_out_accuracy(spark):
    tables = data_dir("sf0.1")
    rows = model.train_sentiment_model(spark, tables).collect()
    assert len(rows) >= 500
    assert all(r.post_id % 5 == 0 for r in rows)
    assert sum(r.rating == r.predicted for r in rows) / len(rows) >= 0.75


def test_model_labels_every_kept_post(spark, medium):
    labels = model.model_scored_posts(spark, medium).collect()
    kept = {r.seq for r in posts.keyword_filter(spark, medium).collect()}
    assert {r.seq for r in labels} == kept
    assert {r.sentiment for r in labels} <= {"positive", "neutral", "negative"}
    windows = model.model_window_counts(spark, medium).collect()
    assert sum(r["count"] for r in windows) == 12 * len(kept)


def test_model_window_report_matches_model_counts(spark, medium):
    counts = {(r.window_start, r.sentiment): r["count"] for r in model.model_window_counts(spark, medium).collect()}
    report = model.model_window_report(spark, medium).collect()
    assert {(r.window_start, r.sentiment): r["count"] for r in report} == counts
    totals: dict = {}
    for (start, _), n in counts.items():
        totals[start] = totals.get(start, 0) + n
    emoji = {"positive": "\U0001F604", "negative": "\U0001F621"}
    for r in report:
        assert r.total == totals[r.window_start]
        bp = (20000 * r["count"] + r.total) // (2 * r.total)
        assert r.percent == f"{bp // 100}.{bp % 100:02d}%"
        assert r.caption == f"{emoji.get(r.sentiment, chr(0x1F610))} : {r.percent}"


def test_training_vectors_carry_no_feature_names(spark, monkeypatch):
    """A list with an entry per feature would be sent with each stage of each training iteration."""
    # Posts made up for the test.
    said = {"positive": "what a good day", "negative": "what a bad day", "neutral": "it is a day"}
    rated = spark.createDataFrame([(f"{text} {n}", rating) for rating, text in said.items() for n in range(4)], "text string, rating string")
    schemas = []
    fit = LogisticRegression.fit
    monkeypatch.setattr(LogisticRegression, "fit", lambda self, rows, *args: schemas.append(rows.schema) or fit(self, rows, *args))
    fitted = ML.fit(rated)
    assert len(schemas) == 1 and len(schemas[0]["_features"].json()) < 10_000
    assert all(r.rating == r.predicted for r in ML.predict(fitted, rated).collect())
