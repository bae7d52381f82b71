"""Documents whose ``doc_id`` is missing or repeated, over rows made up for the test."""

from __future__ import annotations

import os
from collections import Counter

import pytest

import corpus_pipeline
from moodtide.llm import packing, passages, substrings, token_store
from tests.llm.test_documents import prose

BIG = (1 << 60) + 1
SHARED = " ".join(prose(20, 90))
LONG = {k: " ".join(prose(30 + k, 120)) for k in range(8)}
ROWS = [
    (None, LONG[0]), (None, f"{LONG[1]} {SHARED}"), (None, None), (1, f"{SHARED} {LONG[2]}"),
    (2, LONG[3]), (2, LONG[3]), (2, LONG[3]), (3, LONG[4]), (3, f"{LONG[5]} {SHARED}"), (BIG, LONG[6]),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in ROWS], "doc_id long, text string, lang string, source string, n_chars long").repartition(3)


def test_passages_once_for_each_row(docs):
    got = Counter((r.doc_id, r.kept) for r in passages.remove_repeated_passages(docs).collect())
    later = {f"{LONG[1]} {SHARED}": LONG[1], f"{LONG[5]} {SHARED}": LONG[5]}
    assert got == Counter((i, later.get(t, t)) for i, t in ROWS)


def test_substrings_once_for_each_row(docs):
    got = Counter((r.doc_id, r.n_bytes, r.n_removed > 0) for r in substrings.remove_repeated_substrings(docs).collect())
    assert got == Counter((i, len(t or ""), SHARED in (t or "") or t == LONG[3]) for i, t in ROWS)


def test_tokens_of_each_row(spark, docs, tmp_path):
    token_store.write_token_store(docs, str(tmp_path / "store"), shard_tokens=300)
    rows = token_store.read_token_store(spark.read.parquet(str(tmp_path / "store"))).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None] * 3 + sorted(i for i, _ in ROWS if i is not None)
    assert all(a.start + a.n_tokens == b.start for a, b in zip(rows, rows[1:]))
    packed = packing.pack_documents(docs, capacity=4096).collect()
    assert Counter((r.doc_id, r.ids_crc32) for r in packed) == Counter((r.doc_id, r.ids_crc32) for r in rows)


def test_corpus_keeps_each_document_once(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([("a", LONG[4])], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    left = docs
    for _, stage in corpus_pipeline.STAGES[1:4]:
        left = stage(spark, left, str(tmp_path))
    want = [(None, LONG[0]), (None, LONG[1]), (None, None), (1, f"{SHARED} {LONG[2]}"), (2, LONG[3]), (3, LONG[5]), (BIG, LONG[6])]
    assert Counter((r.doc_id, r.text, r.n_chars) for r in left.collect()) == Counter((i, t, len(t or "")) for i, t in want)
