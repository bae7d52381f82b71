"""Corpus operators against brute force, over rows made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from moodtide.llm import decontaminate, language, packing, passages, sharding, shingle_join, substrings, token_store, toxicity

SPACED = re.compile(rb"[^\x20\x09-\x0D]+")
LOWER = bytes(c + 32 if 65 <= c < 91 else c for c in range(256))


def prose(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choice("aeioubdgkmnst") for _ in range(pick.randint(2, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    base, shared = prose(1, 300), prose(2, 120)
    edited = base[:150] + ["changed"] + base[151:]
    return {
        0: " ".join(base), 1: " ".join(base), 2: " ".join(edited), 3: None, 4: "", 5: " \n\t ", 6: "One two", 7: "one TWO",
        8: " ".join(prose(3, 80) + shared + prose(4, 80)), 9: " ".join(prose(5, 10) + shared), 10: "over " * 400, 11: "été naïve 日本 " * 60,
        12: " ".join(prose(6, 6000)), 13: "x" * 3000, 14: " ".join(shared + prose(7, 5) + shared),
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With columns whose names the operators use themselves."""
    rows = [(i, t, "a", 1, [1]) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, text_key string, n_words int, anchors array<int>").repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def test_near_duplicates(docs, nothing, texts):
    sets = {}
    for i, t in texts.items():
        w = SPACED.findall((t or "").encode().translate(LOWER))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_groups(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in texts}
    assert shingle_join.similar_groups(nothing).isEmpty()


def test_repeated_passages(docs, nothing, texts):
    seen, want = {}, {}
    for i, t in sorted(texts.items()):
        w = SPACED.findall((t or "").encode())
        gone = set()
        for k in range(len(w) - 49):
            if seen.setdefault(tuple(w[k : k + 50]), i) < i:
                gone.update(range(k, k + 50))
        want[i] = (len(w), len(gone), hashlib.sha256(b" ".join(x for k, x in enumerate(w) if k not in gone)).hexdigest())
    got = passages.remove_repeated_passages(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == want
    assert next(r.kept for r in got if r.doc_id == 5) == texts[5]
    assert passages.remove_repeated_passages(nothing).isEmpty()


@pytest.mark.parametrize("split_rows", [512, 1])
def test_repeated_substrings(docs, nothing, texts, split_rows, monkeypatch):
    monkeypatch.setattr(substrings, "SPLIT_ROWS", split_rows)
    data = {i: (t or "").encode() for i, t in texts.items()}
    count = {}
    for t in data.values():
        for k in range(len(t) - 399):
            count[t[k : k + 400]] = count.get(t[k : k + 400], 0) + 1
    want = {}
    for i, t in data.items():
        gone = bytearray(len(t))
        for k in range(len(t) - 399):
            if count[t[k : k + 400]] > 1:
                gone[k : k + 400] = b"\1" * 400
        want[i] = (len(t), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(bytes(c for c, g in zip(t, gone) if not g)).hexdigest())
    got = substrings.remove_repeated_substrings(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == want
    assert split_rows == 1 or substrings.remove_repeated_substrings(nothing).isEmpty()


def test_compared_strings_grow_with_texts():
    # One passage between different texts, made up for the test: its surroundings give few rows, not one for each byte.
    rng = np.random.default_rng(5)
    noise = lambda n: rng.integers(97, 123, n, dtype=np.uint8).tobytes()
    middle, n = noise(300), 200
    rows = pa.table({
        "doc_id": np.arange(n), "at": np.zeros(n, np.int32), "n": np.full(n, 201, np.int32), "left": np.full(n, 200, np.int32),
        "copies": np.ones(n, np.int64), "spread": np.full(n, 2), "text": [noise(200) + middle + noise(100) for _ in range(n)],
    })
    found = substrings.compare(400)(rows)
    assert found.num_rows <= 8 * n
    assert sum(len(x) for x in found["strings"].to_pylist()) == 201 * n


def test_benchmark_overlap(spark, docs, nothing, texts, monkeypatch):
    items = [("a", " ".join(texts[8].split()[90:110])), ("b", "ONE two"), ("c", None), (None, "x" * 3000), ("d", "--"), ("e", "over " * 20)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    want = {8: (20, ["a"]), 9: (20, ["a"]), 14: (40, ["a"]), 6: (2, ["b"]), 7: (2, ["b"]), 13: (1, []), 10: (400, ["e"])}
    for limit in (decontaminate.BENCHMARK_BYTES, 1):  # at once, and one item at a time
        monkeypatch.setattr(decontaminate.benchmark_blocks, "__defaults__", (limit,))
        got = {r.doc_id: (r.n_hit, r["items"]) for r in decontaminate.benchmark_overlap(docs, benchmark).collect()}
        assert got == {i: want.get(i, (0, [])) for i in texts}
    assert decontaminate.benchmark_overlap(nothing, benchmark).isEmpty()
    assert decontaminate.benchmark_overlap(docs, benchmark.limit(0)).where("contaminated").isEmpty()


def test_tokens_stored_and_packed(spark, docs, nothing, texts, tmp_path):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {i: [*whole.encode(t or "", add_special_tokens=False).ids, 1] for i, t in texts.items()}
    token_store.write_token_store(docs, str(tmp_path / "store"), shard_tokens=2_000)
    store = spark.read.parquet(str(tmp_path / "store"))
    start = 0
    for r in token_store.read_token_store(store).orderBy("doc_id").collect():
        assert (r.start, r.n_tokens) == (start, len(ids[r.doc_id]))
        start += r.n_tokens
    flat = [x for i in sorted(ids) for x in ids[i]]
    found = []
    for r in store.orderBy("first_doc").collect():
        matrix = token_store.WaveletMatrix(r.planes, r.n_tokens)
        part = flat[len(found) : len(found) + r.n_tokens]
        assert matrix.decode().tolist() == matrix.access(range(r.n_tokens)).tolist() == part
        assert matrix.count(part[0], 1, 50) == part[1:50].count(part[0])
        assert matrix.occurrences(1).tolist() == [k for k, x in enumerate(part) if x == 1]
        found += part
    assert found == flat
    placed: dict[int, list] = {}
    for r in packing.pack_documents(docs, capacity=512).collect():
        placed.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert all(sum(n for _, n in p) <= 512 and all(a + n == b for (a, n), (b, _) in zip(sorted(p), sorted(p)[1:])) for p in placed.values())
    assert sum(n for p in placed.values() for _, n in p) == len(flat)
    assert len(placed) <= -(-len(flat) // 512) + 1
    assert packing.pack_documents(nothing).isEmpty()


def test_shards(spark, docs, texts, tmp_path):
    sharding.write_shards(docs.select("doc_id", "text"), str(tmp_path / "shards"), shards=3, bucket_bytes=2_000)
    rows = sharding.read_slots(spark, str(tmp_path / "shards"), "doc_id long, text string").collect()
    assert {r.doc_id: r.text for r in rows} == texts
    for s in range(3):
        slots = sorted(r._slot for r in rows if r._shard == s)
        assert slots == list(range(len(slots)))
    ids = spark.range(1000)
    moved = ids.select(sharding.shard_of(ids.id, 3).alias("a"), sharding.shard_of(ids.id, 4).alias("b")).where("a != b")
    assert 150 < moved.count() < 350 and moved.where("b != 3").isEmpty()


def test_languages_held_out(spark):
    words = {"en": "the of and that with from this have were which their would there", "de": "der die und nicht eine sich auf werden auch wurde einer nach"}
    make = lambda lang, seed, n: " ".join(random.Random(seed).choices(words[lang].split(), k=n))
    train = spark.createDataFrame([(k, make(x, k, 60), x) for k in range(40) for x in words] + [(99, None, "en"), (98, "text", None)], "doc_id long, text string, lang string")
    test = spark.createDataFrame([(k, make("de" if k % 2 else "en", k, 20)) for k in range(100, 140)] + [(1, None), (2, ""), (3, "12 - 5")], "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in language.identify(test, language.learn_languages(train)).collect()}
    assert got == {k: "de" if k % 2 else "en" for k in range(100, 140)} | {1: "und", 2: "und", 3: "und"}


def test_languages_learned_from_whole_texts(spark):
    notice = "this licence text opens every document " * 50
    texts = [("de", notice + "zwischen gleichzeitig " * 200), ("en", notice + "throughout nevertheless " * 200), ("fr", "aujourd'hui")]
    learned = language.learn_languages(spark.createDataFrame([(k, t, x) for k, (x, t) in enumerate(texts)], "doc_id long, text string, lang string"))
    assert b"gleichzeitig" in learned["de"] and b"nevertheless" in learned["en"] and learned["fr"] == b"aujourd'hui"
    assert all(len(x) <= language.EXCERPT_CHARS + language.EXCERPT_PARTS for x in learned.values())
    same = spark.createDataFrame([(1, "zwischen gleichzeitig"), (2, "qqq")], "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in language.identify(same, learned, least_score=0.9).collect()}
    assert got == {1: "de", 2: "und"}  # no dictionary is clearly the best for the second


def test_toxicity_held_out(spark):
    text = lambda k: " ".join(prose(k, 30)) + (" you vilelout" if k % 4 == 0 else "")  # a made-up insult
    frame = lambda ids: spark.createDataFrame([(k, text(k)) for k in ids] + [(9_000, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 2 == 0), int(k % 4 == 0)) for k in range(400)] + [(9_000, None, 1)], "doc_id long, rude int, toxic int")
    chain = toxicity.train_chain(frame(range(400)), labels, ["rude", "toxic"])
    got = {r.doc_id: r.is_toxic for r in toxicity.score(frame(range(1_000, 1_100)), chain).collect()}
    assert got == {k: k % 4 == 0 for k in range(1_000, 1_100)} | {9_000: False}
    empty = toxicity.train_chain(frame([]).limit(0), labels, ["toxic"])
    assert toxicity.score(frame([1]), empty).where("p_toxic != 0.5").isEmpty()
