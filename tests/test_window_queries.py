"""Windowed, report and topic jobs against their reference SQL."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from moodtide.plans import reference_sql as R
from moodtide.plans import topics, windows
from tests.conftest import assert_same, duck, spark_rows

CASES = [
    (windows.sliding_counts_hour, R.SLIDING_COUNTS_HOUR_SQL),
    (windows.sliding_counts_day, R.SLIDING_COUNTS_DAY_SQL),
    (windows.hourly_window_report, R.HOURLY_WINDOW_REPORT_SQL),
    (windows.daily_window_report, R.DAILY_WINDOW_REPORT_SQL),
    (windows.overall_sentiment_report, R.OVERALL_SENTIMENT_REPORT_SQL),
    (windows.count_payload, R.COUNT_PAYLOAD_SQL),
    (windows.snapshot_document, R.SNAPSHOT_DOCUMENT_SQL),
    (windows.rewindow_counts, R.REWINDOW_COUNTS_SQL),
    (windows.rewindow_counts_day, R.REWINDOW_COUNTS_DAY_SQL),
    (windows.current_window, R.CURRENT_WINDOW_SQL),
    (topics.topic_sentiment_counts, R.TOPIC_SENTIMENT_COUNTS_SQL),
    (topics.topic_hour_windows, R.TOPIC_HOUR_WINDOWS_SQL),
    (topics.topic_window_report, R.TOPIC_WINDOW_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_matches_reference(spark, request, scale, job, sql):
    tables = request.getfixturevalue(scale)
    assert_same(job(spark, tables), duck(tables), sql)


def test_sliding_sums_are_multiples_of_posts(spark, medium):
    from moodtide.plans.posts import sentiment_counts

    posts = sum(r["count"] for r in sentiment_counts(spark, medium).collect())
    hour = sum(r["count"] for r in windows.sliding_counts_hour(spark, medium).collect())
    day = sum(r["count"] for r in windows.sliding_counts_day(spark, medium).collect())
    assert hour == 12 * posts and day == 24 * posts


@pytest.mark.parametrize("as_of", [datetime(2026, 3, 11, 20, 37, tzinfo=timezone.utc), datetime(2026, 3, 5, 3, 0, tzinfo=timezone.utc)])
def test_current_window_as_of(spark, medium, as_of):
    got = spark_rows(windows.current_window(spark, medium, as_of=as_of))
    end_us = int(as_of.timestamp()) // 300 * 300 * 1_000_000
    sql = R.LABELLED_FEED + f"""
SELECT make_timestamp({end_us}) AS window_end, sentiment, count(*)::BIGINT FROM labelled
WHERE epoch_us(arrival_ts) >= {end_us - 3_600_000_000} AND epoch_us(arrival_ts) < {end_us} GROUP BY sentiment"""
    from tests.conftest import duck_rows

    assert got == duck_rows(duck(medium), sql)
    report = windows.current_window_report(spark, medium, as_of=as_of).collect()
    assert sorted((r.sentiment, r["count"]) for r in report) == sorted((r[1], r[2]) for r in got)
