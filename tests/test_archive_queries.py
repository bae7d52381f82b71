"""Archive jobs: scanning indented archives, counts, windows and appends."""

from __future__ import annotations

import json

import pytest

from moodtide.plans import archive
from moodtide.plans import reference_sql as R
from moodtide.sources.archive import archive_documents, read_archive_folder
from tests.conftest import assert_same, duck

CASES = [
    (archive.pretty_archive_scan, R.PRETTY_ARCHIVE_SCAN_SQL),
    (archive.archive_sentiment_counts, R.ARCHIVE_SENTIMENT_COUNTS_SQL),
    (archive.archive_day_windows, R.ARCHIVE_DAY_WINDOWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_matches_reference(spark, request, scale, job, sql):
    tables = request.getfixturevalue(scale)
    assert_same(job(spark, tables), duck(tables), sql)


def test_split_edge_cases(spark):
    content = '{\n    "a": [\n        1\n    ]\n}\n{}\n"keep-alive"\n{\n    "text": "cut'
    files = spark.createDataFrame([("f", content)], "file_name string, content string")
    got = [(r.doc_index, r.doc, r.valid) for r in archive_documents(files).orderBy("doc_index").collect()]
    assert got == [
        (0, '{\n    "a": [\n        1\n    ]\n}', True),
        (1, "{}", True),
        (2, '"keep-alive"', True),
        (3, '{\n    "text": "cut', False),
    ]


def test_archive_append_keeps_every_raw(spark, medium):
    got = sorted(r.raw for r in archive.archive_append(spark, medium).collect())
    want = sorted(r[0] for r in duck(medium).execute("SELECT DISTINCT seq, raw FROM messages").fetchall() for r in [r[1:]])
    assert got == want


def test_capture_twice_keeps_both(spark, medium, tmp_path):
    folder = str(tmp_path / "capture")
    first = archive.capture_to_archive(spark, medium, n=1000, folder=folder).collect()
    raws = {r[0]: r[1] for r in duck(medium).execute("SELECT DISTINCT seq, raw FROM messages").fetchall()}
    for r in first:
        assert json.loads(r.doc) == json.loads(raws[r.seq])
        assert r.doc.splitlines()[1].startswith("    ") if "\n" in r.doc else True
    archive.capture_to_archive(spark, medium, n=1000, folder=folder)
    docs = archive_documents(read_archive_folder(spark, folder)).collect()
    assert len(docs) == 2 * len(first) and all(d.valid for d in docs)
