"""Snapshot document jobs against their reference SQL, plus worked examples."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from moodtide.functions import report as RP
from moodtide.plans import reference_sql as R
from moodtide.plans import snapshots
from tests.conftest import assert_same, duck

CASES = [
    (snapshots.snapshot_scan, R.SNAPSHOT_SCAN_SQL),
    (snapshots.parse_count, R.PARSE_COUNT_SQL),
    (snapshots.display_attributes, R.DISPLAY_ATTRIBUTES_SQL),
    (snapshots.total_count, R.TOTAL_COUNT_SQL),
    (snapshots.sentiment_share, R.SENTIMENT_SHARE_SQL),
    (snapshots.percent_caption, R.PERCENT_CAPTION_SQL),
    (snapshots.snapshot_report, R.SNAPSHOT_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_matches_reference(spark, request, scale, job, sql):
    tables = request.getfixturevalue(scale)
    assert_same(job(spark, tables), duck(tables), sql)


def test_percent_examples(spark):
    pairs = [(10, 35, "28.57%"), (20, 35, "57.14%"), (5, 35, "14.29%"), (1, 32, "3.13%"), (23, 160, "14.38%"),
             (1, 3, "33.33%"), (7, 7, "100.00%"), (0, 0, None), (-4, 100, "-4.00%"), (-1, 3, "-33.33%")]
    df = spark.createDataFrame([(c, t) for c, t, _ in pairs], "c bigint, t bigint")
    got = [r[0] for r in df.select(RP.percent_text(F.col("c"), F.col("t"))).collect()]
    assert got == [p for _, _, p in pairs]


def test_parse_count_examples(spark):
    cases = [(" 7", 7), ("12abc", 12), ("3.9", 3), ("-4", -4), ("+5348", 5348), ("abc", None), ("", None),
             (None, None), ("99999999999999999999", None)]
    df = spark.createDataFrame(cases, "t string, want bigint")
    assert [r[0] for r in df.select(RP.parse_count(F.col("t"))).collect()] == [w for _, w in cases]


def test_display_attributes_are_case_sensitive(spark):
    df = spark.createDataFrame([("negative",), ("positive",), ("Positive",), ("mixed",), (None,), (" neutral",)], "s string")
    got = df.select(RP.emoji(F.col("s")), RP.color(F.col("s"))).collect()
    assert [tuple(r) for r in got] == [
        ("\U0001F621", "#cc422c"), ("\U0001F604", "#2cca3a"),
        ("\U0001F610", "#e8da3a"), ("\U0001F610", "#e8da3a"), ("\U0001F610", "#e8da3a"), ("\U0001F610", "#e8da3a"),
    ]
