"""Filter audit, resampling and quality rules against brute force, over rows made up for the test."""

from __future__ import annotations

import math
import random
import re
from hashlib import sha256
from itertools import permutations
from zlib import crc32

import pytest

from moodtide.llm import filter_audit, quality, resampling

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def prose(seed: int, n: int, words: int = 400) -> str:
    pick = random.Random(seed)
    known = ["".join(pick.choice("aeiouéßbdgkmnst日") for _ in range(pick.randint(1, 14))) for _ in range(words)]
    return " ".join(pick.choice(known) for _ in range(n))


TEXTS = [
    None, "", " \n\t ", "One two", "one TWO one", prose(1, 80), prose(1, 80), prose(2, 200, 20), "LOUD " * 60, prose(3, 60) + " #tag", prose(4, 49),
    prose(5, 50), "a$b\nc|d", "x" * 3000 + " " + "x" * 3000 + " " + "x" * 2999 + "y", "same line\nsame line\n\nsame line\r\n last", prose(6, 9000, 3000),
    "", None, "abcdefgh abcdefghi abcdefgh abcdefghj " * 20, "a b  c\x1cd\x00e", prose(1, 80),
]


@pytest.fixture(scope="module")
def rows():
    """(doc_id, text, source, lang); an id stands in two rows, one is missing."""
    ids = [*range(30, 30 - len(TEXTS), -1)]
    ids[6], ids[9] = ids[5], None
    return [(i, t, [None, "", "web", "mail"][k % 4], ["en", None][k % 2]) for k, (i, t) in enumerate(zip(ids, TEXTS))]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """With columns whose names the operators use themselves."""
    own = [(*r, 1, "x", [1]) for r in rows]
    return spark.createDataFrame(own, "doc_id long, text string, source string, lang string, n_words int, part string, broken array<int>").repartition(3)


def test_filter_audit(spark, docs, rows):
    labels = [(30, 1, 0), (29, 0, 1), (25, 1, 1), (25, 0, None), (None, 1, 1), (22, None, 1), (99, 1, 1)]
    good, toxic = {i for i, q, _ in labels if q == 1 and i}, {i for i, _, t in labels if t == 1 and i}
    failed = []
    for i, text, *_ in rows:
        text = text or ""
        w = SPACED.findall(text)
        smaller = any((t or "") == text and j is not None and (i is None or j < i) for j, t, *_ in rows)
        tests = len(w) < 50, 100 * len(set(w)) < 65 * len(w), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), re.search("[#$%&*|]", text), smaller
        failed.append({f for f, fails in zip("ABCDE", tests) if fails})
    want, removals = {}, {}
    parts = [r[2] or "" for r in rows]
    for order in permutations("ABCDE"):
        left = set(range(len(rows)))
        for step, f in enumerate(order, 1):
            hit = {k for k in range(len(rows)) if f in failed[k]}
            removed, left, before = hit & left, left - hit, hit - left
            for p in set(parts):
                here = lambda ks: sum(parts[k] == p for k in ks)
                removals[p, f] = removals.get((p, f), 0) + here(removed)
                want[p, "".join(order), step] = [
                    here(left), here(removed), here(before), here(k for k in hit if failed[k] == {f}),
                    here(k for k in removed if rows[k][0] in good), here(k for k in removed if rows[k][0] in toxic), f,
                ]
    want = {k: (*v[:6], removals[k[0], v[6]]) for k, v in want.items()}
    found = filter_audit.audit_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()} == want
    assert filter_audit.audit_filters(docs.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")).isEmpty()


def test_resampling(spark, docs, rows):
    target = [prose(2, 30, 20), None, "One two three"]
    buckets = 50

    def features(text):
        w = LETTERS.findall((text or "").encode().translate(bytes(c + 32 if 65 <= c < 91 else c for c in range(256))))
        return len(w), [crc32(x) % buckets for x in w + [b" ".join(p) for p in zip(w, w[1:])]]

    count = lambda texts: [sum(features(t)[1].count(b) for t in texts) for b in range(buckets)]
    s, t = count([r[1] for r in rows]), count(target)
    gain = [math.floor(1000 * math.log((t[b] + 1) * (sum(s) + buckets) / ((s[b] + 1) * (sum(t) + buckets)))) for b in range(buckets)]
    want = []
    for i, text, *_ in rows:
        n, found = features(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        want.append([i, n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    able = sorted((w for w in want if w[1] >= 20), key=lambda w: (-w[4], w[0] is None, w[0]))
    for rank, w in enumerate(able[: len(able) * 40 // 100], 1):
        w[5] = rank
    found = resampling.resample(docs, spark.createDataFrame([(x,) for x in target], "text string"), percent=40, buckets=buckets)
    got = [[r.doc_id, r.n_words, r.n_features, r.weight, r.score, r["rank"]] for r in found.collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert resampling.resample(docs.limit(0), docs.limit(0)).isEmpty()


@pytest.mark.parametrize("size", [1, 2, 3])
def test_features_of_a_text_read_in_blocks(size, monkeypatch):
    text = prose(7, 500).encode()
    whole = [(n, sorted(codes)) for n, codes in resampling.features(text, size)]
    monkeypatch.setattr(resampling, "BLOCK_BYTES", 10)
    blocks = list(resampling.features(text, size))
    assert len(whole) == 1 and len(blocks) > 100
    assert whole == [(sum(n for n, _ in blocks), sorted(c for _, codes in blocks for c in codes))]


def test_quality_measures(docs, rows):
    want = []
    for i, text, *_ in rows:
        w = SPACED.findall(text or "")
        at = {}
        for k in range(len(w) - 2):
            at.setdefault(tuple(w[k : k + 3]), []).append(k)
        repeated = {k + d for ks in at.values() if len(ks) > 1 for k in ks for d in range(3)}
        lines = [x for x in (text or "").split("\n") if SPACED.search(x)]
        want.append((i, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated),
                     len(w) < 50 or 100 * len(repeated) > 50 * len(w)))
    found = quality.judge_quality(docs).collect()
    got = [(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in found]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert not any(r.kept and r.base_failed for r in found)
    assert quality.judge_quality(docs.limit(0)).isEmpty()


def test_quality_limits_follow_the_group(spark):
    """Words of 12 letters are normal in one language and not in the other; symbols are in neither."""
    pick = random.Random(8)
    text = lambda length: " ".join("".join(pick.choices("abcdefghijklmnop", k=length + pick.randint(-1, 1))) for _ in range(100))
    rows = [(k, text(12 if k % 2 else 5), ["en", "de"][k % 2], ["web", None][k // 2 % 2]) for k in range(800)]
    odd = [(1001, text(12), "en", "web"), (1002, text(5), "de", None), (1003, text(12).replace(" ", " # "), "de", "web"), (1004, text(12), "fi", "web")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, source string")
    broken = {r.doc_id: r.broken for r in quality.judge_quality(docs).where("NOT kept").collect()}
    assert set(broken) == {1001, 1002, 1003}
    assert broken[1001] == broken[1002] == ["word_length"] and "symbol_share" in broken[1003]
